"""Scheduled pipeline runs: the tables each run builds and their build order."""
