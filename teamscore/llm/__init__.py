"""Corpus preprocessing for language model training: scanning, filtering, near-duplicate removal and mixing."""
