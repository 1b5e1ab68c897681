"""Link discovery and page selection over stored pages.

Every operator here is a JVM regular-expression job: anchors and ids are
flat, so no page is parsed in Python. Work lists are distinct sets of urls,
deduplicated by an aggregate before they are joined to the (large) pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.markup import any_start_tags, attr, has_class, host, start_tags
from larder.operators.pages import latest_by, successful

# Class of product-card anchors and the shop they link into.
CARD_CLASS = "ProductCard-Root--3g5WI"
CARD_DOMAIN = "https://shop.greenbasket.example"
CARD_HOST = "shop.greenbasket.example"
RELATED_CLASS = "SimilarProducts-Row--3e_Rz"
SKIPPED_CATEGORIES = ("floral",)
# Department anchors of the panel chain, and the positions that are departments.
DEPARTMENT_CLASS = "rmq-7fc413e6"
PANEL_DOMAIN = "https://www.maplemarket.example/"
DEPARTMENT_POSITIONS = (tuple(range(3, 9)), tuple(range(10, 18)))
ITEM_CLASS = "item-info"
ITEM_ID_PREFIX = 14
POST_DOMAIN = "https://www.harborpantry.example/digin/post/"


def _with_html(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull())


def card_anchor_links(html: Column, css_class: str = CARD_CLASS) -> Column:
    """Anchors of the card class, in document order, as their start tags."""
    return F.filter(start_tags(html, "a"), lambda t: has_class(t, css_class))


def extract_product_links(pages: DataFrame, css_class: str = CARD_CLASS,
                          domain: str = CARD_DOMAIN) -> DataFrame:
    """(page_id, pos, url) for each card anchor; pos ranks card anchors on the page."""
    # A page whose html never mentions the class has no card anchor.
    anchors = _with_html(pages).where(F.col("html").contains(css_class)).select(
        "page_id", F.posexplode(card_anchor_links(F.col("html"), css_class)).alias("pos", "tag"))
    href = attr(F.col("tag"), "href")
    return anchors.where(href.isNotNull()).select(
        "page_id", F.col("pos").cast("int").alias("pos"), F.concat(F.lit(domain), href).alias("url"))


def category_listing_pages(pages: DataFrame, skip: tuple[str, ...] = SKIPPED_CATEGORIES) -> DataFrame:
    """Card-chain listing pages: at least three '='-pieces, category not skipped."""
    pieces = F.split(F.col("url"), "=")
    return pages.where(
        (host("url") == F.lit(CARD_HOST)) & (F.size(pieces) >= 3)
        & ~F.element_at(pieces, 3).isin(list(skip)))


def collect_category_links(pages: DataFrame, skip: tuple[str, ...] = SKIPPED_CATEGORIES) -> DataFrame:
    """Distinct product links of all stored listing pages of kept categories."""
    return extract_product_links(category_listing_pages(pages, skip)).select("url").distinct()


def expand_related_links(seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """One hop: product links on seed pages that show a similar-products block."""
    seed_urls = seeds.select("url").distinct()
    related = _with_html(pages).join(seed_urls, "url", "left_semi").where(
        F.col("html").contains(RELATED_CLASS)
        & F.exists(start_tags(F.col("html"), "div"), lambda t: has_class(t, RELATED_CLASS)))
    return extract_product_links(related).select("url").distinct()


def union_links(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.select("url").unionByName(b.select("url")).distinct()


def card_work_list(pages: DataFrame) -> DataFrame:
    """Category links united with the links one hop from them."""
    category = collect_category_links(pages)
    return union_links(category, expand_related_links(category, pages))


def department_pages(pages: DataFrame) -> DataFrame:
    return _with_html(pages).where(F.col("url").endswith("shop/departments.html"))


def extract_department_links(pages: DataFrame, css_class: str = DEPARTMENT_CLASS,
                             domain: str = PANEL_DOMAIN,
                             positions=DEPARTMENT_POSITIONS) -> DataFrame:
    """(page_id, pos, url): class anchors without 'aisles', numbered, at fixed positions."""
    def is_department(t):
        href = attr(t, "href")
        return has_class(t, css_class) & href.isNotNull() & ~href.contains("aisles")

    tags = F.filter(start_tags(F.col("html"), "a"), is_department)
    rows = department_pages(pages).where(F.col("html").contains(css_class)).select(
        "page_id", F.posexplode(tags).alias("pos", "tag"))
    wanted = [p for group in positions for p in group]
    return rows.where(F.col("pos").isin(wanted)).select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        F.concat(F.lit(domain), attr(F.col("tag"), "href")).alias("url"))


def extract_aisle_links(pages: DataFrame, needle: str = "aisles", domain: str = PANEL_DOMAIN) -> DataFrame:
    """(page_id, url): distinct anchor hrefs containing ``needle`` on department pages."""
    hrefs = F.transform(start_tags(F.col("html"), "a"), lambda t: attr(t, "href"))
    rows = department_pages(pages).select("page_id", F.explode(hrefs).alias("href"))
    return rows.where(F.col("href").contains(needle)).select(
        "page_id", F.concat(F.lit(domain), F.col("href")).alias("url")).distinct()


def item_ids_of(html: Column, css_class: str = ITEM_CLASS) -> Column:
    """Item ids of the listing's item divs: id less its prefix, 'undefined' ids dropped."""
    ids = F.transform(F.filter(start_tags(html, "div"), lambda t: has_class(t, css_class)),
                      lambda t: attr(t, "id"))
    kept = F.filter(ids, lambda i: i.isNotNull() & ~i.contains("undefined"))
    return F.transform(kept, lambda i: F.substring(i, ITEM_ID_PREFIX + 1, 1 << 30))


def extract_item_ids(pages: DataFrame) -> DataFrame:
    """(page_id, item_id), distinct, for every item div on every page."""
    return _with_html(pages).where(F.col("html").contains(ITEM_CLASS)).select(
        "page_id", F.explode(F.array_distinct(item_ids_of(F.col("html")))).alias("item_id"))


def extract_post_links(pages: DataFrame, max_page: int | None = 42, domain: str = POST_DOMAIN) -> DataFrame:
    """(slug, url) of distinct post links on listing pages 1 to ``max_page`` (None: all)."""
    number = F.regexp_extract("url", r"/page/([0-9]+)$", 1)
    listing = _with_html(pages).where(
        (number != F.lit("")) & (number.try_cast("long") >= 1)
        & (F.lit(True) if max_page is None else number.try_cast("long") <= max_page))
    hrefs = F.filter(F.transform(any_start_tags(F.col("html")), lambda t: attr(t, "href")),
                     lambda h: h.isNotNull() & h.contains("/post/"))
    slugs = listing.select(F.explode(hrefs).alias("href")).select(
        F.regexp_extract("href", r"/post/([^/?#]*)", 1).alias("slug"))
    return slugs.where(F.col("slug") != F.lit("")).distinct().select(
        "slug", F.concat(F.lit(domain), F.col("slug")).alias("url"))


def title_text(html: Column) -> Column:
    """Raw text of the first title element, NULL when there is none."""
    pattern = r"(?is)<title(?=[\s>])[^>]*>(.*?)</title\s*>"
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))


def select_article_pages(pages: DataFrame, lo: int = 4730, hi: int = 6000, n: int = 1000) -> DataFrame:
    """(number, page_id): the ``n`` smallest article numbers in [lo, hi] whose latest
    successful fetch has 'Article' in its title."""
    number = F.regexp_extract("url", r"/article/([0-9]+)$", 1)
    cands = successful(pages).where(number != F.lit("")).select(
        number.try_cast("long").alias("number"), "page_id", "fetched_at",
        F.coalesce(title_text(F.col("html")).contains("Article"), F.lit(False)).alias("titled"),
    ).where(F.col("number").between(lo, hi))
    latest = latest_by(cands, "number", ["titled"])
    kept = latest.where("titled")
    return kept.select(F.col("number").cast("int").alias("number"), "page_id") \
        .orderBy("number").limit(n)


def limit_links(pages: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` smallest distinct urls in binary order, for a sample run."""
    return pages.select("url").distinct().orderBy("url").limit(n)
