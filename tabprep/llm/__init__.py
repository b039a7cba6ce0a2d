"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with a general interface and one job of the
form ``job(spark, base)`` that applies it to the tables in the folder
``base``.
"""
