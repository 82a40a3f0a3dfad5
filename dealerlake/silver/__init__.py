"""Silver layer: typed, cleaned, consumer-agnostic business entities."""
