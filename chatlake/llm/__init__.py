"""Preparation of text corpora for language-model training: filtering, de-duplication, mixing, encoding and search."""
