"""The merged product feeds and the catalog built from them, value by value.

All rows are made up. Every nutrient of a row has its own amount, so no two
columns can be swapped unnoticed.
"""

from __future__ import annotations

import pytest

from larder.operators import clean
from larder.plans import catalog
from larder.sources.tables import fresh_dir

ARTICLE = ("source string, seq long, name string, store string, ing_info string, calories string, trans_fat string, "
           "total_fat string, saturated_fat string, sodium string, cholesterol string, carbohydrate string, "
           "dietary_fiber string, protein string, total_sugars string, serve_ct string, serve_size string, labels string")
CARD = ("row_index string, product_name string, ingredients string, calories string, trans_fat string, saturated_fat string, "
        "total_fat string, sodium string, cholesterol string, total_carbohydrates string, dietary_fiber string, protein string, "
        "sugars string, labels string, serving_size string, servings_per_container string, store string")
PANEL = ("shard int, seq long, id string, name string, ingred string, calories string, trans_fat string, satu_fat string, "
         "tot_fat string, sodium string, cholestreol string, tot_carhy string, diet_fiber string, protein string, sugar string, "
         "labels string, serv_size string, tot_serv string, store string")
AMOUNTS = [str(n) for n in range(1, 11)]
NONE = [None] * 10


@pytest.fixture(scope="module")
def feeds(spark):
    # Articles name total fat before saturated fat, unlike the catalog.
    article = spark.createDataFrame([
        ("post", 4, "lentil soup", "harbor pantry", "from the post", *AMOUNTS, "9", "1 bowl", "[]"),
        ("article", 7, "lentil soup", "harbor pantry", "lentils, salt", *AMOUNTS, "2", "1 cup", "['vegan', 'Gluten_Free']"),
        ("list", 7, "oat bar", "harbor pantry", None, *NONE, None, None, "{'kosher'}"),
    ], ARTICLE)
    card = spark.createDataFrame([
        ("10", "Rye Bread", "rye", "1,200", *AMOUNTS[1:], "None", "1 slice", "12.0", "Green Basket"),
        ("9", "", "nameless", *AMOUNTS, "None", "", "About", "Green Basket"),
    ], CARD)
    panel = spark.createDataFrame([
        (2, 1, "a1", "Late Copy", "", *AMOUNTS, "[]", "", "", "maple market"),
        (0, 5, "a1", "Apple Juice", "", *AMOUNTS, "[]", "1 glass", "4", "maple market"),
    ], PANEL)
    return article, card, panel


def _expected() -> dict[tuple, tuple]:
    """(source_rank, src_seq, name) -> the other catalog columns."""
    plain = tuple(float(n) for n in range(1, 11))
    swapped_fats = (1.0, 2.0, 4.0, 3.0, *plain[4:])
    return {
        (0, 7, "lentil soup"): ("lentils, salt", *swapped_fats, ["gluten free", "vegan"], "1 cup", 2.0, "Harbor Pantry"),
        (0, 7, "oat bar"): (None, *NONE, ["kosher"], None, None, "Harbor Pantry"),
        (1, 9, None): ("nameless", *plain, None, None, None, "Green Basket"),
        (1, 10, "Rye Bread"): ("rye", 1200.0, *plain[1:], None, "1 slice", 12.0, "Green Basket"),
        (2, 5, "Apple Juice"): (None, *plain, None, "1 glass", 4.0, "Maple Market"),
    }


def test_union_keeps_every_value_in_its_column(feeds):
    rows = clean.union_product_feeds(*feeds)
    assert rows.columns == ["source_rank", "src_seq", *clean.CATALOG_COLUMNS]
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows.collect()} == _expected()


def test_catalog_numbers_named_rows_in_feed_order(spark, feeds):
    stores = spark.createDataFrame(
        [("green", 1, "0", None, "1 Elm St", "Chicago", "IL", "60615"), ("maple", 1, "0", "maple market", "2 Oak St", "chicago", "IL", "01234"),
         ("harbor", 1, None, "harbor pantry", "3 Ash St", "Chicago", "IL", "60601")],
        "feed string, line_no int, src_id string, name string, address string, city string, state string, zipcode string")
    out = fresh_dir(spark, "feed_catalog")
    product = catalog.catalog_from_feeds(spark, *feeds, stores, out)
    named = [(*key[2:], *rest) for key, rest in _expected().items() if key[2]]
    assert [tuple(r) for r in product.orderBy("id").collect()] == [(i, *row) for i, row in enumerate(named)]
    branches = {(r.name, r.address, r.zipcode) for r in catalog.read_catalog(spark, out)[1].collect()}
    assert branches == {("Green Basket", "1 Elm St", "60615"), ("Maple Market", "2 Oak St", "01234"), ("Harbor Pantry", "3 Ash St", "60601")}
