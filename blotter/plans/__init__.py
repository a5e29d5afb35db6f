"""Jobs: compositions of sources, operators and sinks that answer one question each."""
