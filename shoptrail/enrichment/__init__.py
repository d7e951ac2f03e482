"""LLM-generated labels and explanations, with pluggable model backends."""
