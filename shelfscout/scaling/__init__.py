"""Generic utilities for large and skewed tables, with no product-specific logic."""
