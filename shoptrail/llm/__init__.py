"""Text preprocessing for language model training: cleaning, scoring, tokenization and packing.

See ``README.md`` in this folder. Nothing else in the library depends on this package.
"""
