"""Training-data operators: quality, deduplication, privacy, decontamination, scoring and mixing of documents."""
