"""larder: a PySpark engine for building and searching grocery product catalogs.

The library turns stored retailer pages and per-chain CSV feeds into clean
``product`` and ``store`` tables, labels products with dietary evidence, and
answers dietary searches, one at a time or as a whole table of requests.

Layout:

* ``larder.sources``   reading and writing tables, CSV feeds and catalog files
* ``larder.functions`` column expressions (amounts, labels, text) and the
  small Python helpers that run inside Arrow-batched stages (HTML, similarity)
* ``larder.operators`` ``DataFrame -> DataFrame`` operators, one module per stage
* ``larder.plans``     compositions of operators into whole catalog builds, plus
  one ``(spark, tables_dir)`` job per named query
* ``larder.streaming`` Structured Streaming versions of search and item upserts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
