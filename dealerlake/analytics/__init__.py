"""Business analytics built on the consumer-agnostic silver entities."""
