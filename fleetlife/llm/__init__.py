"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, pages or
conversations; ``queries`` applies them to whole tables.  Nothing else in the
library imports this package.
"""
