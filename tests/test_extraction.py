"""Round trips for page extraction: pages are rendered from known rows, then
extracted, and the result must equal the rows. Every shop, product, address
and text below is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from larder.operators import links as L
from larder.operators import products as P

from helpers import rows_of

PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("fetched_at", TimestampType()), StructField("http_status", IntegerType()),
    StructField("html", StringType()),
])
WHEN = dt.datetime(2026, 4, 1, 12, 0, 0)


def pages_of(spark, pages: list[tuple[int, str, str | None]]):
    return spark.createDataFrame([(i, u, WHEN, 200, h) for i, u, h in pages], PAGE_SCHEMA)


# ---------------------------------------------------------------- card pages

CARDS = [
    # name, ingredients, serving size, servings text, nutrition rows, badges
    ("Smoky Black Bean Soup", "Water, black beans, salt", "1 cup (245g)", "4", [
        "Calories 190", "Total Fat 1.5g", "Sodium 1,200mg", "Sugars <1g", "Protein 9g"],
     ["Vegan", "Gluten_Free"]),
    ("Caf&eacute; Latte Bar", None, "1 bar", "About 8", ["Calories 210", "Trans Fat 0g"], []),
]


def render_card(name, ingred, serv, servings, rows, badges) -> str:
    ing = f'<div class="Product-SecondaryText--wF9l_"> {ingred} </div>' if ingred else ""
    body = "".join(f'<div class="Row__15gM6"><span>{r}</span></div>' for r in rows)
    badge = "".join(f'<div class="Diets-DietName--1T3K1">{b}</div>' for b in badges)
    return (
        "<html><head><title>Shop</title></head><body>"
        f'<h1 class="ProductHeader-Name--1ysBV">\n {name}\n</h1>{ing}'
        f'<div class="NutritionTable-ServingInfo--3UL4q extra"><span>Serving size</span><b>{serv}</b></div>'
        f'<div class="NutritionTable-ServingsPerContainer--1nUJT">{servings} servings per container</div>'
        f'<div class="Row__15gM6">Amount per serving</div>{body}{badge}'
        "</body></html>")


def test_card_products_round_trip(spark):
    pages = pages_of(spark, [
        (10 + i, f"https://shop.greenbasket.example/product/p{i}", render_card(*c))
        for i, c in enumerate(CARDS)] + [
        (90, "https://shop.greenbasket.example/product/broken", "<html><body><h1 class='Prod"),
        (91, "https://other.example/product/x", render_card(*CARDS[0])),
    ])
    got = rows_of(P.extract_card_products(pages))
    assert got == rows_of(spark.createDataFrame([
        (10, "Smoky Black Bean Soup", "Water, black beans, salt", "1 cup (245g)", 4.0),
        (11, "Café Latte Bar", None, "1 bar", None),
        (90, None, None, None, None),
    ], "page_id long, name string, ingred string, serv_size string, tot_serv double"))


# ---------------------------------------------------------------- panel pages

def render_panel(name, ingred, serving, servings, lines, last_heading="Nutrition Facts") -> str:
    ing = f"<h3>Ingredients</h3><p>{ingred}</p>" if ingred is not None else ""
    items = "".join(f"<li>{x}</li>" for x in lines)
    return (
        f"<html><body><h2>{name}</h2>{ing}"
        f"<div class='outer'><ul><li>Amount Per Serving</li>{items}</ul>"
        f"<section><h3>{last_heading}</h3><div>Serving Size {serving}</div>"
        f"<span>Servings Per Container {servings}</span></section></div></body></html>")


PANEL_URL = "https://www.maplemarket.example/shop/product-details.items/item_{}"


@pytest.fixture()
def panel_pages(spark):
    return pages_of(spark, [
        (1, PANEL_URL.format("960011"), render_panel(
            "Honey Oat Cereal", "Oats, honey", "1 cup (40g)", "10",
            ["Calories 150", "Total Fat 2.5g", "Sodium 1,200mg", "Sugars <1g", "Calories 160"])),
        (2, PANEL_URL.format("960012"), render_panel(
            "Sea Salt Chips", None, "1 oz", "3 or so", ["Total Carbohydrate 18g", "Protein 2g"])),
        (3, PANEL_URL.format("960013"), render_panel(
            "Not A Product", None, "1 oz", "3", ["Calories 5"], last_heading="Reviews")),
    ])


def test_panel_products_round_trip(spark, panel_pages):
    got = rows_of(P.extract_panel_products(panel_pages))
    assert got == [
        (1, "960011", "Honey Oat Cereal", "Oats, honey", "1 cup (40g)", 10.0),
        (2, "960012", "Sea Salt Chips", None, "1 oz", None),
    ]


# ---------------------------------------------------------------- article pages

def render_article(featured: str, title: str = "Article | Harbor Pantry") -> str:
    return (f"<html><head><title>{title}</title></head><body>"
            f"<div class='article featured'>{featured}</div></body></html>")


ARTICLE_URL = "https://www.harborpantry.example/digin/article/{}"


def test_article_names_by_mode(spark):
    pages = pages_of(spark, [
        (1, ARTICLE_URL.format(4900), render_article(
            "  Crispy   Rice\tCakes with no sugar added   Add to list and more")),
        (2, "https://www.harborpantry.example/digin/post/green-tea",
         render_article("x", title="Green Tea Mochi | Harbor Pantry | Posts")),
        (3, ARTICLE_URL.format(4901), "<html><body><p>no featured block</p></body></html>"),
    ])
    got = rows_of(P.extract_article_names(pages))
    assert got == [(1, "index", "crispy rice cakes with no sugar added"), (2, "post", "Green Tea Mochi")]


# ---------------------------------------------------------------- stores


# ---------------------------------------------------------------- links

def test_product_links_keep_order_and_repeats(spark):
    html = ("<html><body>"
            "<a class='ProductCard-Root--3g5WI big' href='/product/a'>A</a>"
            "<a class='ProductCard-Root--3g5WIx' href='/product/not-a-card'>no</a>"
            "<div class='SimilarProducts-Row--3e_Rz'>"
            "<a href=\"/product/b?x=1\" class=\"ProductCard-Root--3g5WI\">B</a></div>"
            "<a class='ProductCard-Root--3g5WI'>no href</a>"
            "<a class='ProductCard-Root--3g5WI' href='/product/a'>A again</a>"
            "<a class='ProductCard-Root--3g5WI' href='/product/c'")
    got = rows_of(L.extract_product_links(pages_of(spark, [(3, "https://x.example/l", html)])))
    domain = "https://shop.greenbasket.example"
    assert got == [(3, 0, domain + "/product/a"), (3, 1, domain + "/product/b?x=1"),
                   (3, 3, domain + "/product/a")]


def test_department_links_by_position(spark):
    anchors = []
    for i in range(20):
        anchors.append(f"<a class='rmq-7fc413e6' href='shop/dept-{i}.html'>d{i}</a>")
        if i % 5 == 0:
            anchors.append(f"<a class='rmq-7fc413e6' href='shop/aisles/a{i}.html'>aisle</a>")
    html = "<html><body>" + "".join(anchors) + "</body></html>"
    pages = pages_of(spark, [(4, "https://www.maplemarket.example/shop/departments.html", html)])
    got = rows_of(L.extract_department_links(pages))
    domain = "https://www.maplemarket.example/"
    want = [(4, p, f"{domain}shop/dept-{p}.html") for p in [*range(3, 9), *range(10, 18)]]
    assert got == sorted(want, key=repr)
    aisles = rows_of(L.extract_aisle_links(pages))
    assert aisles == sorted([(4, f"{domain}shop/aisles/a{i}.html") for i in (0, 5, 10, 15)], key=repr)


def test_item_ids_and_post_links(spark):
    listing = ("<html><body><div class='item-info' id='item-info-prod960011'></div>"
               "<div class='item-info x' id='item-info-prod960011'></div>"
               "<div class='item-info' id='item-info-produndefined'></div>"
               "<div class='item-info'></div></body></html>")
    posts = ("<html><body><a href='/digin/post/green-tea'>a</a><a href='/digin/post/green-tea#top'>b</a>"
             "<a href='/digin/post/miso-soup/'>c</a><a href='/digin/post/'>empty</a></body></html>")
    pages = pages_of(spark, [
        (1, "https://www.maplemarket.example/shop/aisles/snacks.html", listing),
        (2, "https://www.harborpantry.example/digin/page/3", posts),
        (3, "https://www.harborpantry.example/digin/page/43", posts.replace("green-tea", "late")),
    ])
    assert rows_of(L.extract_item_ids(pages)) == [(1, "960011")]
    post_domain = "https://www.harborpantry.example/digin/post/"
    assert rows_of(L.extract_post_links(pages)) == [
        ("green-tea", post_domain + "green-tea"), ("miso-soup", post_domain + "miso-soup")]
