"""Operators that clean, score, deduplicate and pack text corpora for language-model training."""
