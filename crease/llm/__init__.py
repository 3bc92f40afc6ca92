"""Operators that prepare documents as training text for language models."""
