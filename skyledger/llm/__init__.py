"""Preparing text and vector corpora for model training: filters, deduplication, mixing, packing."""
