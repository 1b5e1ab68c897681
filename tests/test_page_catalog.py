"""The page-built catalog on a few made-up pages, with every expected value written out."""

from __future__ import annotations

import datetime

import pytest

from larder.operators import clean as C
from larder.operators import links as L
from larder.operators.products import _without_daily_value
from larder.functions.html import parse_html
from larder.plans.catalog import build_article_catalog

from test_extraction import render_article

SCHEMA = "page_id long, url string, fetched_at timestamp, http_status int, html string"
HOST = L.POST_DOMAIN.removesuffix("/post/")


def _pages(spark, pages):
    at = datetime.datetime(2026, 3, 2)
    return spark.createDataFrame([(i, url, at, 200, html) for i, (url, html) in enumerate(pages)], SCHEMA)


def test_posts_of_every_listing_page_are_linked(spark):
    pages = _pages(spark, [(f"{HOST}/page/{n}", f'<a href="/post/p{n}">x</a>') for n in (1, 42, 43, 500)])
    assert {r.slug for r in L.extract_post_links(pages).collect()} == {"p1", "p42"}
    assert {r.slug for r in L.extract_post_links(pages, max_page=None).collect()} == {"p1", "p42", "p43", "p500"}


def test_rows_without_an_order_key_are_numbered(spark):
    rows = spark.createDataFrame([("a", 3), ("b", None), ("c", 1), (None, None)], "name string, line long")
    numbered = {r.name: r.id for r in C.assign_row_ids(rows, ["line"]).collect()}
    assert (numbered["c"], numbered["a"]) == (2, 3)
    assert {numbered["b"], numbered[None]} == {0, 1}


def test_an_unknown_store_feed_fails(spark):
    rows = spark.createDataFrame([("elsewhere", 1, None, "x", "y", None, None, None)],
                                 "feed string, line_no int, src_id string, name string, address string, "
                                 "city string, state string, zipcode string")
    with pytest.raises(Exception, match="unknown store feed: elsewhere"):
        C.union_store_feeds(rows).collect()


def test_a_daily_value_does_not_run_into_the_amount():
    rows = parse_html("<div><p>Calories</p><p>543</p><p>23%</p></div><div><b>Sodium 10mg</b></div><div>Fat 5%</div>")
    assert [_without_daily_value(r) for r in rows.find_all("div")] == ["Calories543", "Sodium 10mg", "Fat 5%"]


def test_recipes_are_no_products_and_late_posts_are(spark):
    def page(title, name):
        return render_article(f"{name} add it ingredients: salt. nutrition facts: calories 5, sodium 3mg", title)

    pages = _pages(spark, [
        (f"{HOST}/article/4801", page("Article 1 | Harbor Pantry", "bean soup")),
        (f"{HOST}/article/4802", page("Recipe 2 | Harbor Pantry", "cake")),
        (f"{HOST}/page/43", '<a href="/digin/post/late">x</a>'),
        (f"{L.POST_DOMAIN}late", page("Late Post | Harbor Pantry", "x"))])
    rows = {(r.name, r.source, r.calories, r.sodium) for r in build_article_catalog(pages).collect()}
    assert rows == {("bean soup", "article", 5.0, 3.0), ("Late Post", "post", 5.0, 3.0)}
