"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames; ``jobs`` applies them to the stored tables.
Texts are processed whole. Work is spread by partitions or by keys of bounded size, so one hot source,
one large group of copies or one very long text does not decide how long a job takes.
"""
