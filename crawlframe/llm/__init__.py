"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions of DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this subpackage imports it.
"""
