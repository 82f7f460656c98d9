"""Corpus preparation for language-model training: scoring, deduplication, cleaning and tokenising of documents."""
