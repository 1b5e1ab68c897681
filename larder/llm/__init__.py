"""Operators for preparing text corpora that language models are trained on.

Every operator takes a table of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame. ``larder.llm.jobs`` has one job
``(spark, tables_dir) -> DataFrame`` for each.
"""
