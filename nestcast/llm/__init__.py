"""Preparation of text corpora for training language models: filters, duplicates, tokens, scores."""
