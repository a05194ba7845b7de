"""Training and similarity search for word, node and document embeddings."""
