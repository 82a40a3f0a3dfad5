"""Extraction: join normalised ERP tables into wide extracts and conform extracts to the bronze schema."""
