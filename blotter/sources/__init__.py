"""Sources: stored tables, CSV scans, landed text and remote feeds."""
