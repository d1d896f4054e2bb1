"""Preparing text, pages and vectors for training language models.

Each module holds one operator: a general DataFrame function with documented
parameters, and a thin job of ``(spark, data_dir)`` that applies it to a whole
table of the data folder.
"""
