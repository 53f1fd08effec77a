"""Preparation of text corpora for language-model training: mixing, dedup, extraction, packing, filters."""
