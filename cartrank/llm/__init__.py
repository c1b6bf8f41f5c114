"""Preparing text corpora for language-model training.

Every module holds one operation over a table of documents (or web pages, or vectors)
and a thin function ``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
