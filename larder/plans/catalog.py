"""Whole catalog builds: feeds (or stored pages) to the product and store tables.

The builds write their tables as Parquet below an output folder: ``product``
partitioned by chain (searches that name chains prune whole folders) and
``store``. Work lists and label sets derived from the pages are joined
without a broadcast hint: adaptive execution measures them after their
shuffle and broadcasts them only when they are actually small. Writing and reading back also cuts the lineage of the long
extraction plans, so a lost executor recomputes from the written files, not
from the raw pages.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from larder.functions.labels import normalize_label, parse_label_text, tidy_label_array
from larder.functions.partitions import spread
from larder.functions.text import blank_to_null, collapse_ws, is_blank, strip_ws
from larder.operators import clean as C
from larder.operators import labels as LB
from larder.operators import links as L
from larder.operators import nutrients as N
from larder.operators import pages as PG
from larder.operators import products as P
from larder.operators import stores as ST
from larder.sources.csv_feed import read_feed_csv, read_shard_files, write_feed_csv
from larder.sources.tables import shared_root

log = logging.getLogger(__name__)

PRODUCT_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("name", StringType()),
     StructField("ingred", StringType())]
    + [StructField(n, DoubleType()) for n in C.NUTRIENTS]
    + [StructField("labels", ArrayType(StringType())), StructField("serv_size", StringType()),
       StructField("tot_serv", DoubleType()), StructField("store", StringType())]
)
STORE_SCHEMA = StructType([
    StructField("id", LongType()), StructField("name", StringType()),
    StructField("address", StringType()), StructField("city", StringType()),
    StructField("state", StringType()), StructField("zipcode", StringType()),
])


@dataclass(frozen=True)
class CatalogPaths:
    product: str
    store: str
    violations: str


def catalog_paths(out_dir: str) -> CatalogPaths:
    return CatalogPaths(os.path.join(out_dir, "product"), os.path.join(out_dir, "store"),
                        os.path.join(out_dir, "violations"))


def number_products(rows: DataFrame) -> DataFrame:
    """Named product rows (with ``src_part``) numbered densely in feed order."""
    named = rows.where(F.col("name").isNotNull())
    numbered = C.assign_row_ids(named, C.PRODUCT_ORDER, range_col="src_seq")
    return numbered.select("id", *C.CATALOG_COLUMNS)


def write_catalog(spark: SparkSession, product: DataFrame, store: DataFrame, out_dir: str) -> CatalogPaths:
    """Write both tables, check them as written, and record any violations."""
    paths = catalog_paths(out_dir)
    product.write.mode("overwrite").partitionBy("store").parquet(paths.product)
    store.write.mode("overwrite").parquet(paths.store)
    written_product, written_store = read_catalog(spark, out_dir)
    violations = C.check_constraints(written_product, written_store)
    violations.write.mode("overwrite").parquet(paths.violations)
    n = spark.read.parquet(paths.violations).count()
    if n:
        log.warning("catalog at %s breaks %d constraints; see %s", out_dir, n, paths.violations)
    return paths


def read_catalog(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written product and store tables, columns in catalog order."""
    paths = catalog_paths(out_dir)
    product = spark.read.schema(PRODUCT_SCHEMA).parquet(paths.product).select(
        *[f.name for f in PRODUCT_SCHEMA.fields])
    store = spark.read.schema(STORE_SCHEMA).parquet(paths.store)
    return product, store


# Numbers as exports write them, with or without an exponent; 'nan' stands for a missing one.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _typed(column: str, kind: str) -> Column:
    """A finite number from its text, else NULL."""
    text = strip_ws(column)
    number = F.when(text.rlike(_NUMBER), text.try_cast(kind))
    return F.when(F.abs(number) < float("inf"), number)


def unread_values(raw: DataFrame, table: str, numbers: list[str]) -> DataFrame:
    """(table_name, id, column_name, value) for values that should be numbers and are not."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), _typed(
        c, "long" if c == "id" else "double").alias("number")) for c in numbers])
    return raw.select(F.lit(table).alias("table_name"), F.col("id"), F.inline(values)).where(
        F.col("number").isNull() & ~is_blank("value") & (F.lower(strip_ws("value")) != "nan")).drop("number")


def export_catalog(product: DataFrame, store: DataFrame, out_dir: str) -> CatalogPaths:
    """Write both tables as headed CSV files, every value as text."""
    paths = catalog_paths(out_dir)
    write_feed_csv(product, paths.product)
    write_feed_csv(store, paths.store)
    return paths


def load_catalog(spark: SparkSession, files: CatalogPaths, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load exported CSV files into typed product and store tables; return both as written.

    Names and other texts stay as they are, and ZIP codes keep their zeros. Empty
    ingredients and serving sizes become NULL, and so do amounts that are no finite
    number. Values that could not be read are listed in the ``unread`` table beside the others.
    """
    amounts = [*C.NUTRIENTS, "tot_serv"]
    raw = read_feed_csv(spark, files.product, [f.name for f in PRODUCT_SCHEMA.fields])
    branches = read_feed_csv(spark, files.store, [f.name for f in STORE_SCHEMA.fields])
    typed = {"id": _typed("id", "long"), "labels": parse_label_text("labels")} | {c: _typed(c, "double") for c in amounts}
    typed |= {c: blank_to_null(c) for c in ("ingred", "serv_size")}
    paths = catalog_paths(out_dir)
    raw.select(*[typed.get(c, F.col(c)).alias(c) for c in raw.columns]).write.parquet(paths.product)
    branches.withColumn("id", _typed("id", "long")).write.parquet(paths.store)
    unread = unread_values(raw, "product", ["id", *amounts]).unionByName(unread_values(branches, "store", ["id"]))
    unread.write.parquet(os.path.join(out_dir, "unread"))
    return spark.read.schema(PRODUCT_SCHEMA).parquet(paths.product), spark.read.schema(STORE_SCHEMA).parquet(paths.store)


def merge_shard_files(spark: SparkSession, path: str, columns: list[str], out_path: str) -> DataFrame:
    """One row per item id from the numbered department files, written as one CSV feed and read back.

    Of repeated ids the row of the lowest shard stays, then the one written first.
    """
    shards = read_shard_files(spark, path, columns).withColumn("seq", F.col("seq").cast("long"))
    write_feed_csv(C.merge_item_shards(shards), out_path)
    feed = read_feed_csv(spark, out_path, ["shard", *columns])
    return feed.withColumns({"shard": F.col("shard").cast("int"), "seq": F.col("seq").cast("long")})


def catalog_from_feeds(spark: SparkSession, article_rows: DataFrame, card_feed: DataFrame,
                       panel_shards: DataFrame, store_rows: DataFrame, out_dir: str) -> DataFrame:
    """Clean the three product feeds and the store feeds into the written catalog.

    Returns the product table as read back from ``out_dir``.
    """
    rows = C.union_product_feeds(article_rows, card_feed, panel_shards, with_part=True)
    product = number_products(rows)
    store = C.union_store_feeds(store_rows)
    write_catalog(spark, product, store, out_dir)
    return read_catalog(spark, out_dir)[0]


# ---------------------------------------------------------------- builds from stored pages

CARD_CHAIN = "Green Basket"
PANEL_CHAIN = "Maple Market"
ARTICLE_CHAIN = "Harbor Pantry"
FEED_COLUMNS = ["name", "ingred", *C.NUTRIENTS, "labels", "serv_size", "tot_serv", "store"]


def build_card_catalog(pages: DataFrame, daily_values: bool = True) -> DataFrame:
    """Card-chain feed rows: one per work-list url with a successful fetch (its latest).

    Some nutrition rows end in a daily-value percentage that runs into an amount
    without a unit ("Calories", "543", "23%"). ``daily_values=False`` leaves the
    percentages out, so such amounts are read as printed.
    """
    work = L.card_work_list(pages)
    # Only card product pages can yield a row, so they are selected (and
    # spread over the cores for parsing) before they meet the work list.
    candidates = spread(P.card_product_pages(pages))
    latest = PG.latest_successful(candidates.join(work, "url", "left_semi"), carry=("html",))
    raw = P.parse_card_pages(latest, carry=("url",), spread_rows=False)
    parsed = N.parsed_lines(F.col("rows" if daily_values else "amount_rows"))
    badges = F.filter(F.transform("badges", normalize_label), lambda x: x != F.lit(""))
    return raw.select(
        "url", "page_id", "name", "ingred",
        *N.pivot_lines(parsed, fill=None, drop=("Serving Size",)),
        tidy_label_array(badges).alias("labels"), "serv_size",
        P.number_if_plain(F.col("serv_token")).alias("tot_serv"),
        F.lit(CARD_CHAIN).alias("store"))


def build_panel_catalog(pages: DataFrame) -> DataFrame:
    """Panel-chain feed rows: one per listed item id with a kept product page (its latest)."""
    listings = pages.where(F.col("html").isNotNull() & F.col("url").contains("/aisles/")
                           & ~F.col("url").contains(LB.FACET_MARKER))
    department = F.regexp_extract("url", r"/aisles/([^/.?#]+)", 1)
    listed = listings.select(department.alias("department"),
                             F.explode(L.item_ids_of(F.col("html"))).alias("item_id")) \
        .groupBy("item_id").agg(F.min("department").alias("department"))
    kept = P.parse_panel_pages(PG.successful(pages), carry=("url", "fetched_at")) \
        .withColumn("item_id", P.panel_item_id(F.col("url")))
    latest = PG.latest_by(kept, "item_id", ["name", "ingred", "serv_raw", "last_token", "lines"])
    labels = LB.facet_item_labels(pages).groupBy("item_id").agg(
        F.collect_set("label").alias("facets"))
    rows = latest.join(listed, "item_id").join(labels, "item_id", "left")
    parsed = N.parsed_lines(F.col("lines"))
    return rows.select(
        "item_id", "page_id", "name", "ingred", *N.pivot_lines(parsed, fill=0.0),
        tidy_label_array(F.coalesce("facets", F.array().cast("array<string>"))).alias("labels"),
        F.substring("serv_raw", P.PANEL_SERVING_PREFIX + 1, 1 << 30).alias("serv_size"),
        F.when(F.col("last_token").rlike(r"^[0-9]+$"), F.col("last_token").try_cast("double"))
        .alias("tot_serv"),
        F.lit(PANEL_CHAIN).alias("store"), "department")


def _article_rows(raw: DataFrame, source: str, name: Column, seq: Column) -> DataFrame:
    ingred, nutrition = P.split_sections(F.col("featured"))
    tot, size = N.prose_servings(nutrition)
    return raw.select(
        F.lit(source).alias("source"), seq.cast("long").alias("seq"), name.alias("name"),
        ingred.alias("ingred"), *N.prose_nutrients(nutrition),
        F.lit(None).cast("array<string>").alias("own_labels"),
        size.alias("serv_size"), tot.alias("tot_serv"),
    ).where(F.col("name").isNotNull())


def build_article_catalog(pages: DataFrame) -> DataFrame:
    """Article-chain feed: articles, then posts, then dietary-list entries, one row per name.

    Articles and posts carry facts from their prose; list entries carry only
    their list labels. Rows with ingredients are labelled from name words,
    fuzzy list matches and dairy-free ingredients.
    """
    own = pages.where(F.col("url").contains("/article/") | F.col("url").contains("/post/")
                      | F.col("url").contains("/dietary-lists/"))
    latest = PG.latest_successful(own, carry=("html",))
    # Recipes share the article urls; only the title tells them apart.
    titled = F.col("url").contains("/article/") & L.title_text(F.col("html")).contains("Article")
    articles = P.parse_article_pages(latest.where(titled), spread_rows=False)
    posts_wanted = L.extract_post_links(pages, max_page=None).select("url")
    posts = P.parse_article_pages(latest.join(posts_wanted, "url", "left_semi"), spread_rows=False)
    a = _article_rows(articles.where(F.col("featured").isNotNull()), "article",
                      P.index_name(F.col("featured")),
                      F.regexp_extract("url", r"/article/([0-9]+)", 1).try_cast("long"))
    p = _article_rows(posts, "post", P.post_name(F.col("title")), F.col("page_id"))
    list_lines = LB.extract_label_lists(latest, spread_rows=False).select(
        F.col("label"), F.col("item_name").alias("line"), "page_id", "pos")
    lists = LB.products_from_label_lists(list_lines)
    order = list_lines.select(
        collapse_ws("line").alias("name"),
        (F.col("page_id") * F.lit(1_000_000) + F.col("pos")).alias("seq")) \
        .groupBy("name").agg(F.min("seq").alias("seq"))
    l = lists.join(order, "name").select(
        F.lit("list").alias("source"), "seq", "name", F.lit(None).cast("string").alias("ingred"),
        *[F.lit(None).cast("double").alias(c) for c in N.PROSE_NUTRIENTS.values()],
        F.col("labels").alias("own_labels"), F.lit(None).cast("string").alias("serv_size"),
        F.lit(None).cast("double").alias("tot_serv"))
    rows = C.keep_first(a.unionByName(p).unionByName(l), ["name"],
                        [C.source_rank("source"), "seq"])
    # The rows feed both the name labelling and the final join: checkpoint
    # them (narrow, no html) to the shared folder so the pages are parsed once
    # and a lost executor restarts from here, not from the raw pages.
    shared_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    by_name = LB.name_label_sets(rows.select("name"), list_lines)
    merged = rows.join(by_name, "name", "left")
    evidence = F.concat(F.coalesce("name_labels", F.array().cast("array<string>")),
                        F.when(LB.lacks_keywords("ingred"), F.array(F.lit("dairy free")))
                        .otherwise(F.array().cast("array<string>")))
    labels = (F.when(F.col("source") == F.lit("list"), F.col("own_labels"))
              .when(F.col("ingred").isNotNull(), tidy_label_array(evidence)))
    return merged.select(
        "name", "ingred", *C.NUTRIENTS, labels.alias("labels"), "serv_size", "tot_serv",
        F.lit(ARTICLE_CHAIN).alias("store"), "source", "seq")


def stores_from_pages(pages: DataFrame) -> DataFrame:
    """Branches from the latest successful fetch of every url.

    Only fetches holding store markup carry their html through the
    latest-fetch aggregate; the rest travel as NULL, which keeps the shuffle
    small while the latest fetch is still chosen among all fetches of a url.
    """
    markup = F.lit(False)
    for marker in ST.STORE_MARKERS:
        markup = markup | F.col("html").contains(marker)
    fetches = PG.successful(pages).select(
        "url", "page_id", "fetched_at", F.when(markup, F.col("html")).alias("store_html"))
    latest = PG.latest_by(fetches, "url", ["store_html"]).where(
        F.col("store_html").isNotNull()).withColumnRenamed("store_html", "html")
    return ST.stores_from_pages(latest)


def number_stores(branches: DataFrame) -> DataFrame:
    """Branches numbered by chain, then address, city, state and ZIP code, in text order."""
    chain = F.array_position(F.array(*map(F.lit, (ARTICLE_CHAIN, CARD_CHAIN, PANEL_CHAIN))), F.col("name"))
    numbered = C.assign_sorted_ids(branches, [chain, "address", "city", "state", "zipcode"])
    return numbered.select(*[f.name for f in STORE_SCHEMA.fields])


def build_catalog_stores(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """The numbered store table of all chains' store pages, written and read back."""
    path = catalog_paths(out_dir).store
    shared_root(spark)
    number_stores(stores_from_pages(pages).checkpoint(eager=True)).write.parquet(path)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def build_catalog(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Stored pages to the written product and store tables; returns the product table."""
    article = build_article_catalog(pages).select(
        F.lit(0).alias("source_rank"), F.col("seq").alias("src_seq"),
        C.source_rank("source").alias("src_part"), *FEED_COLUMNS)
    card = build_card_catalog(pages, daily_values=False).select(
        F.lit(1).alias("source_rank"), F.col("page_id").alias("src_seq"),
        F.lit(0).alias("src_part"), *FEED_COLUMNS)
    panel = build_panel_catalog(pages).select(
        F.lit(2).alias("source_rank"), F.col("page_id").alias("src_seq"),
        F.lit(0).alias("src_part"), *FEED_COLUMNS)
    # Numbering reads its input twice (range counts, then rows), so the
    # extracted feed rows are checkpointed first and the pages parsed once.
    shared_root(spark)
    rows = article.unionByName(card).unionByName(panel).checkpoint(eager=True)
    product = number_products(rows)
    branches = stores_from_pages(pages).checkpoint(eager=True)
    write_catalog(spark, product, number_stores(branches), out_dir)
    return read_catalog(spark, out_dir)[0]
