"""Text corpus preprocessing for language models: filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package.
"""
