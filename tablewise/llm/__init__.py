"""Operators for preparing large text corpora: deduplication, filtering, tokenising, archives, mixing."""
