"""Data sources and storage: landing files, databases, CSV and lake tables."""
