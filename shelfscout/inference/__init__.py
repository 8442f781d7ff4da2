"""Prompts and distributed inference with a caller-supplied language model."""
