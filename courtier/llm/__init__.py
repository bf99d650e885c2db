"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents or web pages, and the
job that applies it to a data folder.  Nothing else in the library imports
this package.
"""
