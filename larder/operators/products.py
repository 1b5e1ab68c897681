"""Product facts from stored product pages of the three layouts.

Nested lookups (an element's descendant text, a heading's parent and its
first ``div``) run in one Arrow-batched ``mapInPandas`` stage per layout that
parses each page once and returns raw element texts. Everything after that
(number parsing, cutting, section splitting) is JVM-side column work. Pages are
filtered by url and pruned to ``page_id`` and ``html`` before the Python
stage, so only the pages a layout needs cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from larder.functions.html import Element, map_pages
from larder.functions.markup import host
from larder.functions.partitions import spread
from larder.functions.text import PLAIN_NUMBER, collapse_ws, strip_ws

CARD_HOST = "shop.greenbasket.example"
# Card layout classes.
CARD_NAME = "ProductHeader-Name--1ysBV"
CARD_INGREDIENTS = "Product-SecondaryText--wF9l_"
CARD_INGREDIENTS_FALLBACK = "Product-CollapsibleStatement--1VluS"
CARD_SERVING = "NutritionTable-ServingInfo--3UL4q"
CARD_SERVINGS = "NutritionTable-ServingsPerContainer--1nUJT"
CARD_ROW = "Row__15gM6"
CARD_BADGE = "Diets-DietName--1T3K1"
# Panel layout: the heading that marks a product page, and the ingredient heading.
PANEL_FACTS_HEADING = "Nutrition Facts"
PANEL_INGREDIENTS_HEADING = "Ingredients"
PANEL_SERVING_PREFIX = 13
# Article layout: class of the featured block.
ARTICLE_CLASSES = ["article", "featured"]

_STR_ARRAY = ArrayType(StringType())


def _text(el: Element | None) -> str | None:
    return el.text() if el is not None else None


# ---------------------------------------------------------------- card pages

CARD_RAW_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("name", StringType()),
    StructField("ingred", StringType()), StructField("serv_size", StringType()),
    StructField("serv_token", StringType()), StructField("rows", _STR_ARRAY),
    StructField("amount_rows", _STR_ARRAY), StructField("badges", _STR_ARRAY),
])


def _without_daily_value(row: Element) -> str:
    """A nutrition row's text without a last element that holds only a percentage."""
    text, last = row.text(), row
    while last.element_children():
        last = last.element_children()[-1]
    share = last.text()
    return text.rstrip()[:-len(share.strip())] if share.strip().endswith("%") and last is not row else text


def _card_fields(root: Element, row: dict) -> list[dict]:
    ingred = root.find("div", CARD_INGREDIENTS)
    if ingred is None:
        ingred = root.find("div", CARD_INGREDIENTS_FALLBACK)
    info = root.find("div", CARD_SERVING)
    kids = info.element_children() if info is not None else []
    servings = root.find("div", CARD_SERVINGS)
    tokens = servings.text().split() if servings is not None else []
    return [{
        "name": _text(root.find("h1", CARD_NAME)),
        "ingred": _text(ingred),
        "serv_size": kids[-1].text() if kids else None,
        "serv_token": tokens[0] if tokens else None,
        "rows": [e.text() for e in root.find_all("div", CARD_ROW)][1:],
        "amount_rows": [_without_daily_value(e) for e in root.find_all("div", CARD_ROW)][1:],
        "badges": [e.text() for e in root.find_all("div", CARD_BADGE)],
    }]


def card_product_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull() & F.col("url").contains("/product/")
                       & (host("url") == F.lit(CARD_HOST)))


def parse_card_pages(pages: DataFrame, carry: tuple[str, ...] = (),
                     spread_rows: bool = True) -> DataFrame:
    """Raw element texts of card product pages: one row per page.

    ``carry`` names extra page columns (such as ``url``) to keep. With
    ``spread_rows`` the selected pages, read from files, are spread over the
    cores before parsing; pass False for rows that come out of a join.
    """
    schema = StructType(CARD_RAW_SCHEMA.fields + [
        f for f in pages.schema.fields if f.name in carry])
    cols = [f.name for f in schema.fields]
    picked = card_product_pages(pages).select("page_id", "html", *carry)
    return (spread(picked) if spread_rows else picked).mapInPandas(
        lambda it: map_pages(it, _card_fields, cols, passthrough=("page_id", *carry),
                             row_on_error=True), schema)


def number_if_plain(c: Column) -> Column:
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def extract_card_products(pages: DataFrame) -> DataFrame:
    """(page_id, name, ingred, serv_size, tot_serv) of card product pages."""
    raw = parse_card_pages(pages)
    return raw.select("page_id", "name", "ingred", "serv_size",
                      number_if_plain(F.col("serv_token")).alias("tot_serv"))


# ---------------------------------------------------------------- panel pages

PANEL_RAW_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("name", StringType()),
    StructField("ingred", StringType()), StructField("serv_raw", StringType()),
    StructField("last_token", StringType()), StructField("lines", _STR_ARRAY),
])


def _panel_fields(root: Element, row: dict) -> list[dict]:
    headings = root.find_all("h3")
    if not headings or headings[-1].text() != PANEL_FACTS_HEADING:
        return []
    panel = headings[-1].parent
    ingred = None
    for h in headings:
        if h.text() == PANEL_INGREDIENTS_HEADING:
            sib = h.next_element_sibling()
            ingred = sib.text() if sib is not None else None
            break
    first_div = next((c for c in panel.element_children() if c.tag == "div"), None)
    tokens = panel.text().split()
    outer = panel.parent
    return [{
        "name": _text(root.find("h2")),
        "ingred": ingred,
        "serv_raw": _text(first_div),
        "last_token": tokens[-1] if tokens else None,
        "lines": [li.text() for li in outer.find_all("li")] if outer is not None else [],
    }]


def panel_product_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull() & F.col("url").contains("items/item_"))


def parse_panel_pages(pages: DataFrame, carry: tuple[str, ...] = (),
                      spread_rows: bool = True) -> DataFrame:
    """Raw texts of panel pages whose last h3 is the nutrition heading.

    ``carry`` names extra page columns (such as ``url`` or ``fetched_at``) to
    keep; ``spread_rows`` as in :func:`parse_card_pages`.
    """
    schema = StructType(PANEL_RAW_SCHEMA.fields + [
        f for f in pages.schema.fields if f.name in carry])
    cols = [f.name for f in schema.fields]
    picked = panel_product_pages(pages).select("page_id", "html", *carry)
    picked = spread(picked) if spread_rows else picked
    return picked.mapInPandas(
        lambda it: map_pages(it, _panel_fields, cols, passthrough=("page_id", *carry)), schema)


def panel_item_id(url: Column) -> Column:
    return F.substring_index(url, "item_", -1)


def extract_panel_products(pages: DataFrame) -> DataFrame:
    """(page_id, item_id, name, ingred, serv_size, tot_serv) of kept panel pages."""
    raw = parse_panel_pages(pages, carry=("url",))
    return raw.select(
        "page_id", panel_item_id(F.col("url")).alias("item_id"), "name", "ingred",
        F.substring("serv_raw", PANEL_SERVING_PREFIX + 1, 1 << 30).alias("serv_size"),
        F.when(F.col("last_token").rlike(r"^[0-9]+$"),
               F.col("last_token").try_cast("double")).alias("tot_serv"),
    )


# ---------------------------------------------------------------- article and post pages

ARTICLE_RAW_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("featured", StringType()),
    StructField("title", StringType()),
])


def _article_fields(root: Element, row: dict) -> list[dict]:
    block = root.find("div", where=lambda e: e.classes() == ARTICLE_CLASSES)
    return [{"featured": _text(block), "title": _text(root.find("title"))}]


def article_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull()
                       & (F.col("url").contains("/article/") | F.col("url").contains("/post/")))


def parse_article_pages(pages: DataFrame, carry: tuple[str, ...] = ("url",),
                        spread_rows: bool = True) -> DataFrame:
    """Featured text and title of article and post pages; ``spread_rows`` as in
    :func:`parse_card_pages`."""
    schema = StructType(ARTICLE_RAW_SCHEMA.fields + [
        f for f in pages.schema.fields if f.name in carry])
    cols = [f.name for f in schema.fields]
    picked = article_pages(pages).select("page_id", "html", *carry)
    return (spread(picked) if spread_rows else picked).mapInPandas(
        lambda it: map_pages(it, _article_fields, cols, passthrough=("page_id", *carry)), schema)


def index_name(featured: Column) -> Column:
    """Featured text collapsed, lower-cased and cut before the whole word 'add'."""
    low = F.lower(collapse_ws(featured))
    return F.regexp_replace(F.regexp_replace(low, r"(?U)\badd\b.*$", ""), r"(?U)\s+$", "")


def post_name(title: Column) -> Column:
    return strip_ws(F.substring_index(title, "|", 1))


def article_names(raw: DataFrame) -> DataFrame:
    """(page_id, mode, name) from parsed article and post pages."""
    is_index = F.col("url").contains("/article/")
    is_post = F.col("url").contains("/post/")
    mode = F.when(is_index, F.lit("index")).when(is_post, F.lit("post"))
    name = F.when(is_index, index_name(F.col("featured"))).when(is_post, post_name(F.col("title")))
    return raw.select("page_id", mode.alias("mode"), name.alias("name")).where(
        F.col("mode").isNotNull() & F.col("name").isNotNull())


def extract_article_names(pages: DataFrame) -> DataFrame:
    return article_names(parse_article_pages(pages))


def split_sections(featured: Column) -> tuple[Column, Column]:
    """(ingred, nutrition_text) of an article text; both NULL when unusable."""
    pattern = r"(?is)ingredients:(.*?)nutrition facts:(.*)$"
    found = featured.rlike(pattern)
    ingred = F.regexp_replace(strip_ws(F.regexp_extract(featured, pattern, 1)), r"\.$", "")
    rest = F.regexp_extract(featured, pattern, 2)
    cut = F.when(F.lower(rest).contains("tells you"),
                 F.regexp_extract(rest, r"(?is)^(.*?)tells you", 1)).otherwise(rest)
    nutrition = strip_ws(cut)
    usable = found & ~F.lower(nutrition).startswith("varies by region")
    return F.when(usable, ingred), F.when(usable, nutrition)


def article_sections(raw: DataFrame) -> DataFrame:
    with_block = raw.where(F.col("featured").isNotNull())
    ingred, nutrition = split_sections(F.col("featured"))
    return with_block.select("page_id", ingred.alias("ingred"), nutrition.alias("nutrition_text"))


def split_article_sections(pages: DataFrame) -> DataFrame:
    """(page_id, ingred, nutrition_text) of article and post pages with a featured block."""
    return article_sections(parse_article_pages(pages))

