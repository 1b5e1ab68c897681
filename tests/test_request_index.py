"""Batch search and relaxed requests against plain filters over every item, branch and request."""

from __future__ import annotations

import itertools
import random

import pytest

from larder.operators import search as S

AMOUNTS = S.NUTRIENT_ORDER
ITEM = "id long, name string, ingred string, labels string, store string, " + ", ".join(f"{n} double" for n in AMOUNTS)
REQUEST = ("request_id long, product_name string, store_name array<string>, labels array<string>, contains string, "
           "not_contain string, zipcode string, " + ", ".join(f"{n} string" for n in AMOUNTS))


def _tests(request: dict) -> dict:
    """Each given criterion as a test of an item and a branch."""
    def number(text):
        try:
            return float(text)
        except ValueError:
            return None

    tests = {}
    for n in AMOUNTS:
        if request[n].strip():
            limit = number(request[n])
            sign = -1 if n == "protein" else 1
            tests[n] = lambda i, b, n=n, limit=limit, sign=sign: None not in (limit, i[n]) and sign * i[n] <= sign * limit
    words = {k: request[k].lower().split() for k in ("product_name", "contains", "not_contain")}
    if words["product_name"]:
        tests["product_name"] = lambda i, b: i["name"] is not None and all(w in i["name"].lower() for w in words["product_name"])
    if words["contains"]:
        tests["contains"] = lambda i, b: i["ingred"] is not None and all(w in i["ingred"].lower() for w in words["contains"])
    if words["not_contain"]:
        tests["not_contain"] = lambda i, b: i["ingred"] is not None and not any(w in i["ingred"].lower() for w in words["not_contain"])
    if any(request["store_name"]):
        tests["store_name"] = lambda i, b: i["store"] in request["store_name"]
    if any(request["labels"]):
        tests["labels"] = lambda i, b: all(f"'{x}'" in (i["labels"] or "") for x in request["labels"] if x)
    if request["zipcode"].strip():
        tests["zipcode"] = lambda i, b: b["zipcode"] is not None and b["zipcode"].startswith(request["zipcode"][:-1])
    return tests


def _pairs(tests, items, branches):
    return [(i["id"], b["id"]) for i, b in itertools.product(items, branches)
            if i["store"] == b["name"] and all(t(i, b) for t in tests)] if tests else []


@pytest.fixture(scope="module")
def shop():
    # Made-up products and branches.
    rng = random.Random(4)
    items = [{"id": i, "name": rng.choice(["Oat Milk", "Bean soup", "rye bread", None]), "ingred": rng.choice(["oats, salt", "Milk", "rye", None]),
              "labels": rng.choice(["{'vegan'}", "{'vegan', 'organic'}", None]), "store": rng.choice(["A", "B", None]),
              **{n: rng.choice([None, float(rng.randint(0, 3000)) / 10]) for n in AMOUNTS}} for i in range(150)]
    branches = [{"id": i, "name": n, "zipcode": z} for i, (n, z) in enumerate([("A", "60615"), ("A", "60614"), ("A", None), ("B", "02143"), ("C", "1")])]
    return items, branches


def _request(i, **given):
    blank = dict.fromkeys([*AMOUNTS, "product_name", "contains", "not_contain", "zipcode"], "") | {"store_name": [""], "labels": []}
    return {"request_id": i, **blank, **given}


def _frames(spark, items, branches, requests):
    rows = [tuple(r[c.split()[0]] for c in REQUEST.split(", ")) for r in requests]
    return (spark.createDataFrame([tuple(i[c.split()[0]] for c in ITEM.split(", ")) for i in items], ITEM).repartition(3),
            spark.createDataFrame([tuple(b.values()) for b in branches], "id long, name string, zipcode string").selectExpr("*", "'x' AS address"),
            spark.createDataFrame(rows + rows[:5], REQUEST))


def test_requests_and_their_relaxed_forms_equal_plain_filters(spark, shop):
    rng, (items, branches) = random.Random(9), shop
    choices = {"calories": ["5", " 20 ", "abc"], "protein": ["10", "290", "1,000"], "sugars": ["0.5", "100"], "product_name": ["oat", "MILK oat", "zz"],
               "contains": ["milk", "oats salt"], "not_contain": ["rye", "milk oats"], "zipcode": ["60615", "6", "99999"],
               "store_name": [["A"], ["", "B"], ["A", "B"], ["C"]], "labels": [["vegan"], ["organic", "vegan"], ["kosher"]]}
    requests = [_request(0), _request(1, zipcode="02144"), _request(2, zipcode="99999"), _request(3, calories="abc", zipcode="60615"),
                _request(4, calories="abc", sugars="x"), _request(5, calories="abc")]
    requests += [_request(i, **{k: rng.choice(choices[k]) for k in rng.sample(list(choices), rng.randint(1, 5))}) for i in range(6, 160)]
    answers, relaxed = set(), set()
    for r in requests:
        tests = _tests(r)
        found = _pairs(tests.values(), items, branches)
        answers |= {(r["request_id"], *pair) for pair in found}
        if not found:
            for dropped in tests:
                if n := len(_pairs([t for name, t in tests.items() if name != dropped], items, branches)):
                    relaxed.add((r["request_id"], dropped, n))
    tables = _frames(spark, items, branches, requests)
    assert sorted(map(tuple, S.search_batch(*tables).collect())) == sorted(answers)
    assert sorted(map(tuple, S.relax_empty_requests(*tables).collect())) == sorted(relaxed)
    assert len({c for _, c, _ in relaxed}) == 9 and (3, "calories", relaxed and len(_pairs([_tests(requests[3])["zipcode"]], items, branches))) in relaxed
    nothing = [t.limit(0) for t in tables]
    assert S.search_batch(tables[0], tables[1], nothing[2]).count() == S.relax_empty_requests(nothing[0], *tables[1:]).count() == 0


def test_very_many_criterion_values_change_nothing(spark, shop):
    items, branches = shop
    requests = [_request(i, calories=str(i / 10), sodium=str(300 - i / 10)) for i in range(1200)]
    expected = {(r["request_id"], *pair) for r in requests for pair in _pairs(_tests(r).values(), items, branches[:1])}
    found = S.search_batch(*_frames(spark, items, branches[:1], requests)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def _answer_arrivals(items, branches, requests):
    """What the request stream does with each batch of new requests."""
    return S.match_requests(requests, S.index_catalog(items, branches))


@pytest.mark.parametrize("answer", [S.search_batch, S.relax_empty_requests, _answer_arrivals])
def test_requests_and_items_are_not_copied_to_every_machine(spark, shop, tmp_path, answer):
    """Spark takes stored tables for small, as their files are; only the branches may be copied."""
    requests = [_request(i, calories=str(i), contains="oats") for i in range(50)]
    tables = _frames(spark, *shop, requests)
    stored = []
    for n in (0, 2):
        tables[n].write.parquet(str(tmp_path / str(n)))
        stored.append(spark.read.parquet(str(tmp_path / str(n))))
    plan = answer(stored[0], tables[1], stored[1])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("answer", [S.search_batch, S.relax_empty_requests, _answer_arrivals])
def test_stored_branches_are_not_copied_to_every_machine(spark, shop, tmp_path, answer):
    stored = []
    for n, table in enumerate(_frames(spark, *shop, [_request(i, calories=str(i), zipcode="60615") for i in range(50)])):
        table.write.parquet(str(tmp_path / str(n)))
        stored.append(spark.read.parquet(str(tmp_path / str(n))))
    plan = answer(*stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_chain_given_as_text_is_one_chain():
    assert S.Criteria.from_mapping({"store_name": "Green Basket"}).chains == ("Green Basket",)
