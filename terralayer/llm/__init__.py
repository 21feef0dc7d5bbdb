"""Cleaning and mixing of text corpora for language-model training.

Each module holds one operation on a table of documents or web pages and works on whole texts and
whole tables. Nothing outside this subpackage imports it.
"""
