"""Ingredient lists, their history, the crawl frontier and numbered stores on made-up pages."""

from __future__ import annotations

import datetime as dt
import random

from larder.operators import clean as C
from larder.operators import ingredients as I
from larder.operators.recrawl import PANEL_ITEM_URL, plan_recrawl
from larder.plans.catalog import number_stores

from test_extraction import render_article, render_card, render_panel

SCHEMA = "page_id long, url string, fetched_at timestamp, http_status int, html string"
CARD, POST = "https://shop.greenbasket.example/product/", "https://www.harborpantry.example/digin/post/"
START = dt.datetime(2026, 3, 2)


def _split(text: str) -> list[str]:
    pieces, depth = [""], 0
    for c in text:
        depth = depth + 1 if c == "(" else max(depth - 1, 0) if c == ")" else depth
        if c == "," and not depth:
            pieces.append("")
        else:
            pieces[-1] += c
    return sorted({" ".join(p.lower().split()) for p in pieces} - {""}, key=str.encode)


def test_lists_are_split_outside_brackets(spark):
    rng = random.Random(2)
    texts = ["Salt,  sugar  Cane , SALT,,", "a (b, c (d, e)), f", "a (b, (c), d", "a), b (c, d) e, f)", "((x,y),z", "", " ,", "()", "a,)(,b"]
    texts += ["".join(rng.choices("ab ,,()", k=rng.randint(1, 25))) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "list string").select("list", I.split_ingredients("list").alias("found"))
    found = {r.list: r.found for r in rows.collect()}
    assert found.pop(None) is None
    assert found == {t: _split(t) for t in texts}


def test_profile_has_every_ingredient_and_label(spark):
    items = spark.createDataFrame([(1, "Salt, rye", "{'vegan'}"), (2, "salt", "['Vegan', 'organic']"), (3, "oats, oats", None), (4, "salt", "None"),
                                   (5, None, "{'kosher'}"), (6, " , ", "{'kosher'}")], "id long, ingred string, labels string")
    found = {(r.ingredient, r.label): (r["items"], r.labelled, round(r.lift, 9)) for r in I.ingredient_label_profile(items).collect()}
    assert found == {("salt", "vegan"): (3, 2, round(2 / 3 / 0.5, 9)), ("salt", "organic"): (3, 1, round(1 / 3 / 0.25, 9)),
                     ("rye", "vegan"): (1, 1, 2.0), ("rye", "organic"): (1, 0, 0.0), ("oats", "vegan"): (1, 0, 0.0), ("oats", "organic"): (1, 0, 0.0)}


def test_previous_rows_are_found_across_stretches_of_time(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["hot", "hot", "hot", "cold"]), START + dt.timedelta(minutes=30 * rng.randint(0, 60))) for i in range(300)]
    table = spark.createDataFrame(rows, "n long, key string, at timestamp").repartition(4)
    found = {r.n: r.previous and r.previous.n for r in I.with_previous(table, "key", "at", "n", ["n"]).collect()}
    expected = {}
    for key in ("hot", "cold"):
        order = [n for _, n in sorted((at, n) for n, k, at in rows if k == key)]
        expected |= dict(zip(order, [None, *order]))
    assert found == expected


def test_changes_of_ingredients_between_fetches(spark):
    def page(html):
        return f"<html>{html}</html>"

    def card(ingredients):
        return page(render_card("Soup", ingredients, "1 cup", "2 servings", [], []))

    def article(ingredients, title="Article | Harbor Pantry"):
        return page(render_article(f"Soup ingredients: {ingredients}. nutrition facts: calories 5", title))

    soup, item, post, recipe = CARD + "soup", PANEL_ITEM_URL + "7", POST + "stew", POST.replace("post/", "article/") + "4801"
    fetches = [(soup, 0, 200, card("INGREDIENTS: Salt, Peas")), (soup, 1, 200, card("peas,  salt, peas")), (soup, 2, 500, card("wheat")),
               (soup, 3, 200, card("milk").replace("</html>", "")), (soup, 4, 200, card("")), (soup, 200, 200, card("peas, milk (skim, dried)")), (soup, 201, 200, card("peas")),
               (item, 5, 200, page(render_panel("Rye", "rye, salt", "Serving Size 1 oz", "2", []))),
               (item, 4, 200, page(render_panel("Rye", "rye", "Serving Size 1 oz", "2", []))),
               (post, 1, 200, article("beans", "Stew")), (post, 1, 200, article("beans, ham", "Stew")),
               (recipe, 1, 200, article("eggs", "Recipe")), (recipe, 2, 200, article("flour", "Recipe"))]
    pages = spark.createDataFrame([(i, url, START + dt.timedelta(hours=h), status, html) for i, (url, h, status, html) in enumerate(fetches)], SCHEMA)
    found = sorted(tuple(r) for r in I.ingredient_changes(pages).drop("fetched_at").collect())
    assert found == [(5, soup, 1, ["milk (skim, dried)"], ["salt"]), (6, soup, 5, [], ["milk (skim, dried)"]),
                     (7, item, 8, ["salt"], []), (10, post, 9, ["ham"], [])]


def test_pages_are_parsed_once_for_their_changes(spark):
    pages = spark.createDataFrame([(1, CARD + "1", START, 200, "<html></html>")], SCHEMA)
    plan = I.ingredient_changes(pages)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "MapInPandas" not in plan


def test_recrawl_lists_pages_without_a_usable_fetch(spark):
    listing = "https://shop.greenbasket.example/a?featured=all&category=soup"
    cards = "".join(f'<a class="ProductCard-Root--3g5WI" href="/product/{n}">x</a>' for n in ("good", "bad", "new", "bad"))
    fetches = [(listing, 0, 200, cards), (CARD + "good", 1, 200, "<html></html>"), (CARD + "good", 2, 404, None), (CARD + "bad", 1, 503, "<html></html>"),
               (CARD + "bad", 9, 200, "<html>"), (CARD + "bad", 3, 404, None), ("https://www.maplemarket.example/aisles/x.html", 0, 500, '<div class="item-info" id="12345678901234XY">'),
               ("https://www.harborpantry.example/digin/page/99", 0, 200, '<a href="/digin/post/late">x</a>')]
    pages = spark.createDataFrame([(i, url, START + dt.timedelta(hours=h), status, html) for i, (url, h, status, html) in enumerate(fetches)], SCHEMA)
    found = {tuple(r) for r in plan_recrawl(pages).collect()}
    assert found == {(CARD + "bad", "Green Basket", 3, 200, START + dt.timedelta(hours=9)), (CARD + "new", "Green Basket", 0, None, None),
                     (PANEL_ITEM_URL + "XY", "Maple Market", 0, None, None), (POST + "late", "Harbor Pantry", 0, None, None)}


def test_stores_are_numbered_in_text_order(spark):
    rows = [("Maple Market", "1 A St", "Z", "Il", "02143"), ("Green Basket", "é", "B", None, None), ("Green Basket", "z", "B", None, None),
            ("Green Basket", None, "B", None, None), ("Harbor Pantry", "9", None, "Il", "1"), ("Harbor Pantry", "10", None, "Il", "1"), ("Harbor Pantry", "10", None, "Il", None)]
    table = spark.createDataFrame(rows, "name string, address string, city string, state string, zipcode string").repartition(4)
    found = [tuple(r)[1:] for r in sorted(number_stores(table).collect())]
    assert found == [rows[i] for i in (6, 5, 4, 3, 2, 1, 0)]
    many = spark.range(5000).selectExpr("CAST(hash(id) AS string) AS t").repartition(7)
    numbered = sorted((r.id, r.t) for r in C.assign_sorted_ids(many, ["t"]).collect())
    assert [i for i, _ in numbered] == list(range(5000)) and [t for _, t in numbered] == sorted(t for _, t in numbered)
    assert C.assign_sorted_ids(many.limit(0), ["t"]).count() == 0
