"""Operators that prepare text corpora for training language models: extract, filter, deduplicate, count and mix."""
