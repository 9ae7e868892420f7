"""Preparing text for language-model training.

Each module holds one operator: de-duplication of lines and documents,
benchmark decontamination, main-text extraction, quality and language-model
scores, token counts, sequence packing, vector search and sharding.
"""
