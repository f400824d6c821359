"""Retry-safe sinks: output folders, alert messages, the control store and the rule store."""
