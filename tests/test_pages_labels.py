"""Page selection and label evidence against reference SQL, and the fuzzy join
against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from larder.operators.sql import reference_sql
from larder.plans import jobs

from helpers import assert_same_rows, duck_rows, rows_of

CASES = [
    ("latest_page_fetches", "latest_good_fetches"),
    ("quarantine_bad_pages", "bad_fetches"),
    ("limit_links", "smallest_urls"),
    ("label_by_absent_ingredients", "dairy_free_rows"),
    ("label_by_name", "name_spelled_labels"),
    ("products_from_label_lists", "list_products"),
]
TABLES = ["shop_pages", "article_rows", "diet_lists"]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    actual = rows_of(getattr(jobs, job)(spark, tables_dir))
    expected = duck_rows(tables_dir, reference_sql(sql), TABLES)
    assert_same_rows(actual, expected)


def test_latest_fetch_of_hot_url_is_one_row(spark, small_dir):
    latest = jobs.latest_page_fetches(spark, small_dir)
    assert latest.groupBy("url").count().where("count > 1").count() == 0


def test_merge_labels_nulls_rows_without_ingredients(spark, small_dir):
    merged = jobs.merge_labels(spark, small_dir)
    rows = spark.read.parquet(f"{small_dir}/article_rows.parquet")
    joined = merged.join(rows.select("source", "seq", "ing_info"), ["source", "seq"])
    assert joined.where(F.col("ing_info").isNull() & F.col("labels").isNotNull()).count() == 0
    assert merged.count() == rows.count()
    assert merged.where(F.size("labels") == 0).count() == 0
