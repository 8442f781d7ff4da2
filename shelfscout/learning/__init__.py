"""Machine learning models trained on the product catalogue."""
