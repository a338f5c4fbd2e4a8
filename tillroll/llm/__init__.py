"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and a job taking
``(spark, root)`` that applies the operator to the ``documents`` table in ``root``.
"""
