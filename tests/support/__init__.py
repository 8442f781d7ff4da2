"""Test helpers: small tables, brute-force reference implementations, and result comparisons."""
