"""Column expressions for text, numbers, JSON values, model responses and scores."""
