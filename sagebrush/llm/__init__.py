"""Preparing text corpora for language-model training.

Filters, near-duplicate removal, tokenizing and packing, each written as a
Spark job over a table of documents.
"""
