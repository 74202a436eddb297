"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this subpackage.
"""
