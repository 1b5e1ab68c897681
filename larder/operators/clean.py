"""Cleaning and integration: conform per-chain feeds into the catalog layout.

Each chain's feed arrives with its own column names and every value as text.
Conforming maps columns **by name** (a missing mapped column is an error),
turns '' into NULL, parses amounts and label text, and capitalizes chain
names. Keep-first deduplication uses an aggregate of ``min(struct(order,
row))`` per key, which Spark combines map-side before the shuffle, so a key
that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.labels import parse_label_text
from larder.functions.text import blank_to_null as blank_col
from larder.functions.text import capitalize_words, parse_amount, strip_ws
from larder.sources.tables import shared_root

NUTRIENTS = ["calories", "trans_fat", "satu_fat", "tot_fat", "sodium", "cholesterol",
             "tot_carhy", "diet_fiber", "protein", "sugars"]
TEXT_COLUMNS = ["name", "ingred", "serv_size"]
CATALOG_COLUMNS = ["name", "ingred", *NUTRIENTS, "labels", "serv_size", "tot_serv", "store"]

# Catalog column <- feed column, for each chain's feed layout.
CARD_MAPPING = {
    "name": "product_name", "ingred": "ingredients", "calories": "calories",
    "trans_fat": "trans_fat", "satu_fat": "saturated_fat", "tot_fat": "total_fat",
    "sodium": "sodium", "cholesterol": "cholesterol", "tot_carhy": "total_carbohydrates",
    "diet_fiber": "dietary_fiber", "protein": "protein", "sugars": "sugars",
    "labels": "labels", "serv_size": "serving_size", "tot_serv": "servings_per_container",
    "store": "store",
}
ARTICLE_MAPPING = {
    "name": "name", "ingred": "ing_info", "calories": "calories", "trans_fat": "trans_fat",
    "satu_fat": "saturated_fat", "tot_fat": "total_fat", "sodium": "sodium",
    "cholesterol": "cholesterol", "tot_carhy": "carbohydrate", "diet_fiber": "dietary_fiber",
    "protein": "protein", "sugars": "total_sugars", "labels": "labels",
    "serv_size": "serve_size", "tot_serv": "serve_ct", "store": "store",
}
PANEL_MAPPING = {
    "name": "name", "ingred": "ingred", "calories": "calories", "trans_fat": "trans_fat",
    "satu_fat": "satu_fat", "tot_fat": "tot_fat", "sodium": "sodium",
    "cholesterol": "cholestreol", "tot_carhy": "tot_carhy", "diet_fiber": "diet_fiber",
    "protein": "protein", "sugars": "sugar", "labels": "labels", "serv_size": "serv_size",
    "tot_serv": "tot_serv", "store": "store",
}

# Article sources in priority order: a name's row is taken from the first.
SOURCE_PRIORITY = ["article", "post", "list"]
# Store feeds in id order, and the chain of the feed that carries no name.
STORE_FEED_ORDER = ["harbor", "green", "maple"]
UNNAMED_FEED_CHAIN = {"green": "Green Basket"}


def conform_feed(feed: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = (),
                 constants: Mapping[str, str] | None = None) -> DataFrame:
    """Rename by name into the catalog layout and type the values.

    ``keep`` columns pass through first (keys such as ``row_index``);
    ``constants`` fill catalog columns the feed lacks (such as the chain).
    """
    constants = dict(constants or {})
    missing = [src for tgt, src in mapping.items() if tgt not in constants and src not in feed.columns]
    if missing:
        raise ValueError(f"feed lacks mapped columns: {missing}")
    out: list[Column] = [F.col(k) for k in keep]
    for tgt in CATALOG_COLUMNS:
        if tgt in constants:
            raw = F.lit(constants[tgt])
        elif tgt in mapping:
            raw = F.col(mapping[tgt]).cast("string")
        else:
            raw = F.lit(None).cast("string")
        if tgt in TEXT_COLUMNS:
            val = blank_col(raw)
        elif tgt in NUTRIENTS or tgt == "tot_serv":
            val = parse_amount(raw)
        elif tgt == "labels":
            val = parse_label_text(raw)
        else:
            val = capitalize_words(raw)
        out.append(val.alias(tgt))
    return feed.select(*out)


def conform_card_feed(card_feed: DataFrame) -> DataFrame:
    return conform_feed(card_feed, CARD_MAPPING, keep=["row_index"])


def conform_article_rows(merged_rows: DataFrame) -> DataFrame:
    return conform_feed(merged_rows, ARTICLE_MAPPING)


def conform_panel_shards(merged_shards: DataFrame) -> DataFrame:
    return conform_feed(merged_shards, PANEL_MAPPING, keep=["id"])


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The whole first row per key by ``order`` (which must be unique per key).

    ``min`` over a struct led by the order columns is combined map-side, so
    repeats of one key are reduced in every task before the shuffle.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in payload])
    first = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    return first.select(*[F.col(k) for k in key], *[F.col(f"_first.{c}").alias(c) for c in payload]) \
        .select(*df.columns)


def source_rank(c: str | Column = "source") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(SOURCE_PRIORITY))):
        expr = F.when(col == F.lit(s), F.lit(i)).otherwise(expr)
    return expr


def merge_item_shards(shards: DataFrame) -> DataFrame:
    """One row per item id: the row from the lowest shard, then smallest seq."""
    return keep_first(shards, ["id"], ["shard", "seq"])


def merge_sources_by_priority(rows: DataFrame) -> DataFrame:
    """One row per exact name: best source (article, post, list), then smallest seq."""
    return keep_first(rows, ["name"], [source_rank("source"), "seq"])


# Order of every merged product row: chain rank, position in the chain's feed,
# and the article source's priority (article seqs restart in each source).
PRODUCT_ORDER = ["source_rank", "src_seq", "src_part"]


def union_product_feeds(article_rows: DataFrame, card_feed: DataFrame, panel_shards: DataFrame,
                        with_part: bool = False) -> DataFrame:
    """Bag union of the three conformed feeds with their order keys.

    Harbor rows come first (rank 0), then Green Basket (1), then Maple Market
    (2). ``with_part`` keeps ``src_part``, the source priority that orders
    Harbor rows sharing a seq.
    """
    articles = merge_sources_by_priority(article_rows)
    a = conform_feed(articles, ARTICLE_MAPPING, keep=["seq", "source"]).select(
        F.lit(0).alias("source_rank"), F.col("seq").cast("long").alias("src_seq"),
        source_rank("source").alias("src_part"), *CATALOG_COLUMNS)
    c = conform_feed(card_feed, CARD_MAPPING, keep=["row_index"]).select(
        F.lit(1).alias("source_rank"), strip_ws("row_index").try_cast("long").alias("src_seq"),
        F.lit(0).alias("src_part"), *CATALOG_COLUMNS)
    panels = merge_item_shards(panel_shards)
    p = conform_feed(panels, PANEL_MAPPING, keep=["seq"]).select(
        F.lit(2).alias("source_rank"), F.col("seq").cast("long").alias("src_seq"),
        F.lit(0).alias("src_part"), *CATALOG_COLUMNS)
    out = a.unionByName(c).unionByName(p)
    return out if with_part else out.drop("src_part")


def drop_unnamed(df: DataFrame, col: str = "name") -> DataFrame:
    """Rows whose name is neither NULL nor ''; white-space names stay."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """'' becomes NULL in the given columns, in one projection."""
    wanted = set(columns)
    return df.select(*[blank_col(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def assign_row_ids(df: DataFrame, order: Sequence[str], id_col: str = "id",
                   range_col: str | None = None, bucket_size: int = 1 << 20) -> DataFrame:
    """Dense ids from 0 in ``order`` without a single-partition window.

    ``range_col`` (default: the last order column) is a whole number. Rows are
    grouped into key ranges: the order columns before it plus ``range_col div
    bucket_size``. Ranges are counted map-side, their running offsets come from
    a window over the small table of range counts, and rows are numbered within
    their range by the remaining order columns. No task holds more than one
    range, whatever the skew of the leading columns.
    """
    order = list(order)
    range_col = range_col or order[-1]
    cut = order.index(range_col)
    lead, within_order = order[:cut], order[cut:]
    keyed = df.withColumn("_range", F.floor(F.col(range_col) / F.lit(bucket_size)))
    range_keys = [*lead, "_range"]
    counts = keyed.groupBy(*range_keys).agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(
        Window.orderBy(*range_keys).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*[F.col(k).alias(f"_of_{k}") for k in range_keys],
                            F.coalesce(running, F.lit(0)).alias("_offset"))
    # Rows without an order key form ranges of their own and are numbered too.
    same_range = F.lit(True)
    for k in range_keys:
        same_range = same_range & keyed[k].eqNullSafe(offsets[f"_of_{k}"])
    numbered = keyed.join(offsets, same_range).drop(*[f"_of_{k}" for k in range_keys])
    within = F.row_number().over(Window.partitionBy(*range_keys).orderBy(*within_order)) - 1
    return numbered.withColumn(id_col, (F.col("_offset") + within).cast("long")).drop(
        "_range", "_offset")


def assign_sorted_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id") -> DataFrame:
    """Dense ids from 0 in the sort order of ``order``, for keys of any type.

    The sort cuts the rows into ranges of about equal size, one per task. The sorted rows
    are checkpointed with their place in their range, and each range starts where the
    ranges before it end. So only one row per range is ever gathered.
    """
    shared_root(df.sparkSession)
    place = F.monotonically_increasing_id()
    placed = df.sort(*order).withColumn("_range", F.shiftright(place, 33)).withColumn(
        "_place", place.bitwiseAND(F.lit((1 << 33) - 1))).checkpoint(eager=True)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.join(starts, "_range").withColumn(id_col, F.col("_start") + F.col("_place")).drop("_range", "_place", "_start")


def union_store_feeds(store_rows: DataFrame) -> DataFrame:
    """All store feed rows as one store table with ids in feed, then line order.

    A feed that is not in ``STORE_FEED_ORDER`` has no place in that order and fails the job.
    """
    feed_rank = F.raise_error(F.concat(F.lit("unknown store feed: "), F.coalesce("feed", F.lit("NULL")))).cast("int")
    for i, f in reversed(list(enumerate(STORE_FEED_ORDER))):
        feed_rank = F.when(F.col("feed") == F.lit(f), F.lit(i)).otherwise(feed_rank)
    name = F.col("name")
    for feed, chain in UNNAMED_FEED_CHAIN.items():
        name = F.when(F.col("feed") == F.lit(feed), F.lit(chain)).otherwise(name)
    rows = store_rows.select(
        feed_rank.alias("_feed_rank"),
        F.col("line_no").cast("long").alias("_line"),
        capitalize_words(name).alias("name"),
        F.col("address"),
        capitalize_words("city").alias("city"),
        capitalize_words("state").alias("state"),
        F.col("zipcode"),
    )
    numbered = assign_row_ids(rows, ["_feed_rank", "_line"])
    return numbered.select("id", "name", "address", "city", "state", "zipcode")


def check_constraints(product: DataFrame, store: DataFrame) -> DataFrame:
    """(table_name, id, rule) for rows breaking NOT NULL, the key or the chain reference."""

    def nulls(df, table, col):
        return df.where(F.col(col).isNull()).select(
            F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
            F.lit(f"not_null_{col}").alias("rule"))

    def dup_keys(df, table):
        return df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
            F.lit("primary_key").alias("rule"))

    names = store.where(F.col("name").isNotNull()).select(F.col("name").alias("_chain")).distinct()
    orphans = product.where(F.col("store").isNotNull()).join(
        names, F.col("store") == F.col("_chain"), "left_anti").select(
        F.lit("product").alias("table_name"), F.col("id").cast("long").alias("id"),
        F.lit("foreign_key").alias("rule"))
    parts = [
        nulls(product, "product", "name"),
        nulls(product, "product", "store"),
        dup_keys(product, "product"),
        orphans,
        nulls(store, "store", "name"),
        nulls(store, "store", "address"),
        dup_keys(store, "store"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
