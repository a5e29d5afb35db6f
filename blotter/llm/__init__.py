"""Preparation of language-model training data: filters, near-duplicate removal, mixing and packing."""
