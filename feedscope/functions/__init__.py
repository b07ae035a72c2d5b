"""Column-level functions: text cleaning, tokenizing, JSON payloads and times."""
