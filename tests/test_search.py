"""Search filters, joins and projections against reference SQL and hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from larder.operators import search as S
from larder.operators.sql import reference_sql
from larder.plans import jobs

from helpers import assert_same_rows, duck_rows, rows_of

CASES = [
    ("search_flagship", "flagship_pairs"),
    ("count_results", "flagship_count"),
    ("join_product_stores", "product_store_pairs"),
    ("filter_nutrient_max", "items_under_bounds"),
    ("filter_nutrient_min", "items_min_protein"),
    ("filter_labels", "items_with_labels"),
    ("filter_name_words", "items_name_words"),
    ("filter_chains", "items_of_chains"),
    ("filter_zip_prefix", "branches_near_zip"),
    ("filter_contains", "items_containing"),
    ("filter_not_contains", "items_not_containing"),
    ("search", "soup_search_pairs"),
    ("project_result", "projected_pairs"),
    ("validate_requests", "invalid_thresholds"),
]
TABLES = ["catalog_items", "catalog_branches", "search_requests"]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    actual = rows_of(getattr(jobs, job)(spark, tables_dir))
    expected = duck_rows(tables_dir, reference_sql(sql), TABLES)
    assert_same_rows(actual, expected)


@pytest.fixture()
def items(spark):
    # Hand-made catalog rows covering NULL, NaN, case and substring edge cases.
    rows = [
        Row(id=1, name="2% Milk", ingred="Whole Milk, Sugar", calories=100.0, trans_fat=0.0,
            tot_fat=1.0, sodium=10.0, tot_carhy=10.0, protein=8.0, sugars=5.0,
            labels="{'Organic', 'Dairy-Free'}", store="A"),
        Row(id=2, name="12 eggs", ingred="BUCKWHEAT, WATER", calories=float("nan"), trans_fat=0.5,
            tot_fat=2.0, sodium=20.0, tot_carhy=20.0, protein=float("nan"), sugars=1.0,
            labels='["gluten_free"]', store="A"),
        Row(id=3, name="Oat bar", ingred=None, calories=None, trans_fat=None, tot_fat=None,
            sodium=None, tot_carhy=5.0, protein=None, sugars=None, labels="set()", store="B"),
        Row(id=4, name="Oats", ingred="Oats", calories=300.0, trans_fat=0.0, tot_fat=0.0,
            sodium=0.0, tot_carhy=60.0, protein=5.0, sugars=0.0, labels=None, store="a"),
    ]
    return spark.createDataFrame(rows)


@pytest.fixture()
def branches(spark):
    rows = [
        Row(id=10, name="A", address="1 Main St", city="Chicago", state="Il", zipcode="60615"),
        Row(id=11, name="A", address="2 Elm Ave", city="Chicago", state="Il", zipcode="60612-1234"),
        Row(id=12, name="B", address="3 Oak", city=None, state=None, zipcode=None),
        Row(id=13, name="a", address="4 Pine", city="Oak Park", state="Il", zipcode="06061"),
    ]
    return spark.createDataFrame(rows)


def _ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_percent_is_literal(items):
    assert _ids(S.filter_name_words(items, "2%")) == [1]


def test_trans_fat_zero_keeps_zero_only(items):
    assert _ids(S.filter_nutrient_max(items, {"trans_fat": 0})) == [1, 4]


def test_carbohydrate_bound_binds_carbohydrate(items, branches):
    got = S.search(items, branches, {"tot_carhy": 10})
    assert got.columns[-1] == "tot_carhy"
    assert sorted({r.product_id for r in got.collect()}) == [1, 3]


def test_not_contain_drops_buckwheat_and_unknown(items):
    assert _ids(S.filter_not_contains(items, "wheat")) == [1, 4]


def test_nan_protein_fails_lower_bound(items):
    assert _ids(S.filter_nutrient_min(items, {"protein": 5})) == [1, 4]


def test_no_criteria_gives_no_rows(items, branches):
    for request in ({}, {"store_name": [""]}, {"product_name": "   "}):
        got = S.search(items, branches, request)
        assert got.count() == 0
        assert got.columns == ["product_id", "store_id", "product_name", "store_name", "store_address"]


def test_unknown_key_and_bad_number_raise(items, branches):
    with pytest.raises(ValueError):
        S.search(items, branches, {"colour": "red"})
    with pytest.raises(ValueError):
        S.search(items, branches, {"calories": "abc"})


def test_zip_prefix_matches_start_only(branches):
    assert _ids(S.filter_zip_prefix(branches, "60615")) == [10, 11]


def test_chain_match_is_case_sensitive(items, branches):
    pairs = S.join_product_stores(items, branches)
    assert sorted((r.id, r.store_id) for r in pairs.collect()) == [
        (1, 10), (1, 11), (2, 10), (2, 11), (3, 12), (4, 13)]


def test_labels_whole_and_normalized(items):
    parsed = S.with_label_array(items)
    assert _ids(S.filter_labels(parsed, ["dairy_free", "ORGANIC"])) == [1]
    assert _ids(S.filter_labels(parsed, ["free"])) == []
    got = {r.id: r.labels for r in parsed.collect()}
    assert got[1] == ["dairy free", "organic"] and got[3] is None and got[4] is None


def test_one_label_or_chain_may_be_given_as_text():
    one = S.Criteria.from_mapping({"labels": "Gluten-Free", "store_name": "Green Basket"})
    assert one == S.Criteria.from_mapping({"labels": ["gluten free"], "store_name": ["Green Basket"]})


def test_result_columns_follow_criteria(items, branches):
    got = S.search(items, branches, {"sugars": 50, "calories": 500, "zipcode": "60615",
                                     "contains": "milk"})
    assert got.columns == ["product_id", "store_id", "product_name", "store_name", "store_address",
                           "calories", "sugars", "zipcode", "ingred"]


def test_batch_equals_single_search(spark, items, branches):
    # Made-up request log rows, including a repeated row and an invalid threshold.
    reqs = [
        dict(request_id=1, product_name="", store_name=["A"], calories="", trans_fat="",
             tot_fat="", sodium="", tot_carhy="", protein=" 5 ", sugars="", labels=[],
             contains="milk,", not_contain="", zipcode="60615"),
        dict(request_id=1, product_name="", store_name=["A"], calories="", trans_fat="",
             tot_fat="", sodium="", tot_carhy="", protein=" 5 ", sugars="", labels=[],
             contains="milk,", not_contain="", zipcode="60615"),
        dict(request_id=2, product_name="oat", store_name=[""], calories="1,000", trans_fat="",
             tot_fat="", sodium="", tot_carhy="", protein="", sugars="", labels=[],
             contains="", not_contain="", zipcode=""),
        dict(request_id=3, product_name="o", store_name=[], calories="", trans_fat="",
             tot_fat="", sodium="", tot_carhy="70", protein="", sugars="", labels=[" "],
             contains="", not_contain="wheat", zipcode=""),
        dict(request_id=4, product_name="", store_name=[], calories="", trans_fat="",
             tot_fat="", sodium="", tot_carhy="", protein="", sugars="", labels=[],
             contains="", not_contain="", zipcode=""),
    ]
    requests = spark.createDataFrame(reqs)
    got = sorted(tuple(r) for r in S.search_batch(items, branches, requests).collect())
    expected = []
    singles = {
        1: {"store_name": ["A"], "protein": 5, "contains": "milk,", "zipcode": "60615"},
        3: {"product_name": "o", "tot_carhy": 70, "not_contain": "wheat"},
    }
    for rid, req in singles.items():
        for r in S.search(items, branches, req).collect():
            expected.append((rid, r.product_id, r.store_id))
    assert got == sorted(expected)
    bad = S.validate_requests(requests).collect()
    assert [(r.request_id, r.field, r.value) for r in bad] == [(2, "calories", "1,000")]


def test_search_has_no_python_stage_or_shuffle(spark, small_dir):
    plan = jobs.search_flagship(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
