"""Operators that prepare text corpora for training language models.

Each module holds one operator.  Texts are read as Arrow batches, words are
found and hashed with NumPy inside the tasks, and Spark partitions, shuffles
and joins everything that documents have to share.
"""
