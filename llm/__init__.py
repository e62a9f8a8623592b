"""Preparing text for training language models: filters, scoring, near-copy removal, tokenizing and packing."""
