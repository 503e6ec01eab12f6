"""Operators that prepare a large text corpus for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function, and beside it a job of
``(spark, folder)`` that applies the operator to the whole ``documents`` or ``embeddings`` table of a folder.
"""
