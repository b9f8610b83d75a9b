"""Skew-resistant DataFrame operators that keep work distributed when the data has hot keys."""
