"""Data sources: stored tables, topics, log files and saved CSV results."""
