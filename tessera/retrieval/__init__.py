"""Passage chunking, lexical embeddings, exact and approximate vector search, prompt assembly."""
