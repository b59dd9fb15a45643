"""Preparation of text corpora for training: deduplication, filtering, labelling and mixing."""
