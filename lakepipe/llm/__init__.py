"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the corpus tables of a folder.
"""
