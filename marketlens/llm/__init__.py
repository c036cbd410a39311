"""Preparing text corpora for language-model training: copies, near copies, quality, safety, tokens and packing."""
