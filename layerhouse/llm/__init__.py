"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or pages) and a
job ``(spark, source_dir) -> DataFrame`` that applies it to the stored table.
Nothing else in the library imports this subpackage.
"""
