"""Data quality checks that detect problems in the extracts before they reach a model."""
