"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Each module implements one DataFrame operator, and ``jobs`` applies them to a data directory.
Nothing else in the library depends on this package.
"""
