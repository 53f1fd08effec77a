"""DataFrame operators: vocabularies, centroids, mixtures, topics, graphs, sketches."""
