"""Text preprocessing for language model training: crawls, filtering, deduplication, tokenization and packing."""
