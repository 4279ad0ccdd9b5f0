"""Preparing large text corpora for language-model training.

Each module holds one operator over documents or vectors; ``jobs`` applies
them to the tables of a corpus folder.
"""
