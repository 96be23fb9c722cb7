"""Operators that prepare text corpora for training language models.

The package stands alone: the rest of the library never imports it.
"""
