"""Continuous versions of the jobs, fed by download attempts as they land."""
