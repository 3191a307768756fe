"""Preparation of text corpora for language-model training.

One module per operator; ``queries`` applies each of them to the stored tables.
Nothing else in the library imports this subpackage.
"""
