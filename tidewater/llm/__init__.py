"""Preparing text corpora for language-model training, one operator per module.

Each module has a DataFrame operator with its own columns and parameters, and a job of
``(spark, root)`` that applies it to a whole table of the lake.
"""
