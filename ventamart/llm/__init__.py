"""Training-data operators: language, quality, duplicates, secrets, tokens, mixing, search."""
