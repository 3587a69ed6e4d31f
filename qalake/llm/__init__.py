"""Operators for preparing language-model training data: tokens, fingerprints, filters, packing."""
