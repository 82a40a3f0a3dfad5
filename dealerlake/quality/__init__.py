"""Data profiling, audits and reconciliations that check the data against the feeds' assumptions."""
