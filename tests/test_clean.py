"""Feed cleaning and integration against reference SQL and hand-made rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from larder.operators import clean as C
from larder.operators.sql import reference_sql
from larder.plans import catalog, jobs
from larder.sources.csv_feed import read_feed_csv, write_feed_csv
from larder.sources.tables import fresh_dir

from helpers import assert_same_rows, duck_rows, rows_of

CASES = [
    ("merge_item_shards", "first_shard_rows"),
    ("merge_sources_by_priority", "first_source_rows"),
    ("drop_unnamed", "named_card_rows"),
    ("blank_to_null", "card_feed_nulled"),
    ("union_store_feeds", "merged_store_rows"),
    ("check_constraints", "broken_constraints"),
    ("conform_card_feed", "card_conformed"),
    ("conform_panel_shards", "panel_conformed"),
    ("conform_article_rows", "article_conformed"),
    ("parse_catalog_labels", "parsed_catalog_labels"),
    ("feed_csv_round_trip", "card_feed_rows"),
]
TABLES = ["card_feed", "article_rows", "panel_shards", "store_rows", "catalog_items",
          "catalog_branches"]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    actual = rows_of(getattr(jobs, job)(spark, tables_dir))
    expected = duck_rows(tables_dir, reference_sql(sql), TABLES)
    assert_same_rows(actual, expected)


def test_amount_rule(spark):
    texts = ["<1", "1,200", "12.0", " 12.5 ", "", "nan", "About", None, "<<1", ".5", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from larder.functions.text import parse_amount

    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [1.0, 1200.0, 12.0, 12.5, None, None, None, None, None, 0.5, 0.0]


def test_label_text_variants(spark):
    texts = ["{'Dairy-Free', 'gluten_free'}", "[]", "set()", "None", "", None,
             '["Vegan", "vegan ", \'KOSHER\']']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from larder.functions.labels import parse_label_text

    got = [r[0] for r in df.select(parse_label_text("t")).collect()]
    assert got == [["dairy free", "gluten free"], None, None, None, None, None, ["kosher", "vegan"]]


def test_missing_mapped_column_fails(spark):
    feed = spark.createDataFrame([("1", "x")], "row_index string, product_name string")
    with pytest.raises(ValueError, match="lacks mapped columns"):
        C.conform_card_feed(feed)


def test_dense_ids_across_ranges(spark):
    # Order keys spread over several ranges, with a hot leading value.
    rows = [(0, i * 7) for i in range(300)] + [(1, i) for i in range(50)] + [(2, 10 ** 9 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "r int, s long")
    got = C.assign_row_ids(df, ["r", "s"], bucket_size=64).orderBy("r", "s").collect()
    assert [g.id for g in got] == list(range(len(rows)))


def test_dense_ids_match_reference_order(spark, small_dir):
    got = rows_of(jobs.assign_row_ids(spark, small_dir))
    rows = jobs._product_rows(spark, small_dir).select(*C.PRODUCT_ORDER).collect()
    order = sorted(rows, key=lambda r: (r.source_rank, r.src_seq, r.src_part))
    expected = sorted(((i, r.source_rank, r.src_seq) for i, r in enumerate(order)), key=repr)
    assert got == expected


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up feed values with commas, quotes, line breaks, blanks and NULLs.
    rows = [("0", 'a, "b"', "x\ny", "  pad  ", "", None), ("1", "tab\there", "café", "\r\n", '""', "")]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string, d string, e string")
    path = fresh_dir(spark, "csv-test")
    write_feed_csv(df, path)
    back = read_feed_csv(spark, path, df.columns)
    assert sorted(back.collect()) == sorted(df.collect())


def test_catalog_from_feeds_writes_tables(spark, small_dir):
    product = jobs.catalog_from_feeds(spark, small_dir)
    ids = sorted(r.id for r in product.select("id").collect())
    assert ids == list(range(len(ids)))
    names = {r.store for r in product.select("store").distinct().collect()}
    assert names == {"Harbor Pantry", "Green Basket", "Maple Market"}
    union = jobs._product_rows(spark, small_dir)
    assert product.count() == union.count()
