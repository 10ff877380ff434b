"""Scheduled batch jobs that read sources, apply operators and keep stores up to date."""
