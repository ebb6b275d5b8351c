"""Readers and writers for files, databases, external stores, the catalog and updatable tables."""
