"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenisation and packing.

The rest of the library does not depend on this package.
"""
