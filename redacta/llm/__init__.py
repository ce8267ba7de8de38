"""Operators for preparing text, token and embedding corpora for language-model training."""
