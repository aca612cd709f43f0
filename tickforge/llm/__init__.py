"""Operators that prepare text, page and embedding corpora for training language models."""
