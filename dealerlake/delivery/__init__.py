"""Delivery: split feeds into JSON batches, post them from the executors, and log every request."""
