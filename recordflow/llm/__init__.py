"""Preparation of text corpora for language-model training: filtering,
deduplication, decontamination, mixing, sharding and formatting."""
