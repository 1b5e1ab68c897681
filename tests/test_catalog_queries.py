"""Queries over the catalogs this library writes: their constraint report and a
search over the catalog built from pages, each against an independent check."""

from __future__ import annotations

import math
import os

import duckdb

from larder.operators.sql import reference_sql
from larder.plans import catalog, jobs
from larder.sources.tables import fresh_dir, read_table

from helpers import rows_of


def test_catalog_violations_match_reference_sql_on_written_tables(spark, small_dir):
    out = fresh_dir(spark, "catalog-check")
    catalog.catalog_from_feeds(
        spark, read_table(spark, small_dir, "article_rows"), read_table(spark, small_dir, "card_feed"),
        read_table(spark, small_dir, "panel_shards"), read_table(spark, small_dir, "store_rows"), out)
    paths = catalog.catalog_paths(out)
    got = rows_of(spark.read.parquet(paths.violations))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW catalog_items AS SELECT * FROM read_parquet('{paths.product}/*/*.parquet', "
                "hive_partitioning = true)")
    con.execute(f"CREATE VIEW catalog_branches AS SELECT * FROM read_parquet('{paths.store}/*.parquet')")
    want = sorted(con.execute(reference_sql("broken_constraints")).fetchall(), key=repr)
    assert got == want
    assert set(jobs.catalog_violations(spark, small_dir).columns) == {"table_name", "id", "rule"}


def test_check_constraints_on_broken_rows(spark):
    from larder.operators import clean as C
    # Made-up catalog rows: a NULL name, a NULL store, a repeated id, a chain
    # with no branch, and a branch table with a repeated id and NULL fields.
    product = spark.createDataFrame(
        [(1, "Oats", "Green Basket"), (2, None, "Green Basket"), (3, "Tea", None),
         (3, "Tea", "Green Basket"), (4, "Soup", "green basket"), (5, "", "Maple Market")],
        "id long, name string, store string")
    store = spark.createDataFrame(
        [(10, "Green Basket", "1 Main St"), (10, "Maple Market", "2 Oak Ave"),
         (11, None, "3 Elm St"), (12, "Maple Market", None)],
        "id long, name string, address string")
    got = rows_of(C.check_constraints(product, store))
    assert got == sorted([
        ("product", 2, "not_null_name"), ("product", 3, "not_null_store"),
        ("product", 3, "primary_key"), ("product", 4, "foreign_key"),
        ("store", 10, "primary_key"), ("store", 11, "not_null_name"),
        ("store", 12, "not_null_address"),
    ], key=repr)


def test_search_page_catalog_equals_plain_filter(spark, small_dir):
    got = jobs.search_page_catalog(spark, small_dir)
    root = spark.sparkContext.getCheckpointDir()
    built = sorted(d for d in os.listdir(root.replace("file:", "")) if d.startswith("page_catalog-"))
    product, store = catalog.read_catalog(spark, os.path.join(root, built[-1]))
    branches = store.collect()
    want = []
    for p in product.collect():
        labels = p.labels or []
        ing = (p.ingred or "").lower() if p.ingred is not None else None
        if ("organic" in labels and p.calories is not None and not math.isnan(p.calories)
                and p.calories <= 300 and p.protein is not None and not math.isnan(p.protein)
                and p.protein >= 5 and ing is not None and "sugar" in ing and "wheat" not in ing):
            for b in branches:
                if b.name == p.store and b.zipcode is not None and b.zipcode.startswith("6061"):
                    want.append((p.id, p.name, b.id, b.name, b.address, p.calories, p.protein,
                                 b.zipcode, p.ingred))
    assert len(want) > 0
    assert rows_of(got) == sorted(want, key=repr)
