"""Operators that prepare text, page and vector data for training language models."""
