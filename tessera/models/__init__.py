"""Feature preparation and MLlib model jobs (flights, taxi fares, documents, embeddings)."""
