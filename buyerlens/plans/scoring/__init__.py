"""Scoring, inspection and maintenance jobs for models stored as tables."""
