"""Preparation of text corpora for training language models.

One module per operation, each usable on any DataFrame of documents or pages;
``jobs`` holds the ready-made jobs over the landing tables.
"""
