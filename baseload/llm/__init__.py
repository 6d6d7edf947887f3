"""Text corpus preparation for language model training: cleaning, deduplication and tokenization.

This subpackage uses the library's shared helpers, but nothing else in the library depends on it.
"""
