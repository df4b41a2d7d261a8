"""Operators for preparing text corpora to train language models.

Each module holds one operator with a general interface, and one thin query that
applies it to the tables of a corpus folder.
"""
