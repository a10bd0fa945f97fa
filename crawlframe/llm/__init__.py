"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of stored tables.  Nothing outside this subpackage
imports it.
"""
