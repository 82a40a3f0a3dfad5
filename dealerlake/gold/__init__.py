"""Gold: build the ten all-string partner feeds and export them as files."""
