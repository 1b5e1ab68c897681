"""Ingredient lists: split, related to dietary labels, and followed through the crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.labels import parse_label_text
from larder.functions.text import collapse_ws
from larder.operators import pages as PG
from larder.operators import products as P
from larder.sources.tables import shared_root

# Follows the brackets from one comma to the next. ``open`` is the unfinished piece, ``depth`` how many
# brackets it has open; a closing bracket without an opening one is plain text.
_JOIN_BRACKETS = """
aggregate(
    split({text}, ','),
    named_struct('done', CAST(array() AS array<string>), 'open', CAST(NULL AS string), 'depth', 0),
    (state, piece) -> transform(
        array(named_struct(
            'joined', concat_ws(',', state.open, piece),
            'depth', aggregate(split(regexp_replace(piece, '[^()]', ''), ''), state.depth,
                               (depth, c) -> CASE c WHEN '(' THEN depth + 1 WHEN ')' THEN greatest(depth - 1, 0) ELSE depth END))),
        next -> named_struct(
            'done', IF(next.depth = 0, array_append(state.done, next.joined), state.done),
            'open', IF(next.depth = 0, CAST(NULL AS string), next.joined),
            'depth', next.depth))[0],
    state -> IF(state.open IS NULL, state.done, array_append(state.done, state.open)))
"""


def split_ingredients(column: str) -> Column:
    """The sorted set of ingredients in a list: lower case, split at commas outside round brackets.

    An unclosed bracket runs to the end of the text. NULL gives NULL.
    """
    text = F.col(column)
    pieces = F.when(text.contains("("), F.expr(_JOIN_BRACKETS.format(text=column))).otherwise(F.split(text, ","))
    tidy = F.transform(pieces, lambda piece: collapse_ws(F.lower(piece)))
    return F.array_sort(F.array_distinct(F.array_remove(tidy, "")))


def ingredient_label_profile(items: DataFrame) -> DataFrame:
    """(ingredient, label, items, labelled, lift): how often products with an ingredient carry a label.

    There is a row for every ingredient and label, also where they never meet. ``lift``
    is the label's share of the ingredient's products, divided by its share of all.
    """
    known = items.select(split_ingredients("ingred").alias("ingredients"), parse_label_text("labels").alias("labels")).where(
        F.size("ingredients") > 0)
    totals = known.agg(F.count(F.lit(1)).alias("n")).select(F.col("n")).scalar()
    labels = known.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n_label"))
    every_label = labels.agg(F.collect_list(F.struct("label", "n_label")).alias("l")).scalar()
    each = known.select(F.explode("ingredients").alias("ingredient"), "labels")
    # The output has this size by definition: the labels are few, the ingredients many.
    pairs = each.groupBy("ingredient").agg(F.count(F.lit(1)).alias("items")).select("ingredient", "items", F.inline(every_label))
    met = each.select("ingredient", F.explode("labels").alias("label")).groupBy("ingredient", "label").agg(
        F.count(F.lit(1)).alias("met"))
    labelled = F.coalesce("met", F.lit(0))
    return pairs.join(met, ["ingredient", "label"], "left").select(
        "ingredient", "label", "items", labelled.cast("long").alias("labelled"),
        (labelled / F.col("items") / (F.col("n_label") / totals)).alias("lift"))


def page_ingredients(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, ingredients) of every usable fetch of a product page that lists some."""
    usable = pages.where(PG.fetch_fault().isNull())
    carry = ("url", "fetched_at")
    articles = P.parse_article_pages(usable, carry=carry).where(
        ~F.col("url").contains("/article/") | F.col("title").contains("Article"))
    texts = articles.select("page_id", *carry, P.split_sections(F.col("featured"))[0].alias("ingred"))
    for parsed in (P.parse_card_pages(usable, carry=carry), P.parse_panel_pages(usable, carry=carry)):
        texts = texts.unionByName(parsed.select("page_id", *carry, "ingred"))
    listed = texts.withColumn("ingred", F.regexp_replace("ingred", r"(?iU)^\s*ingredients:", ""))
    return listed.select("page_id", *carry, split_ingredients("ingred").alias("ingredients")).where(F.size("ingredients") > 0)


def with_previous(rows: DataFrame, key: str, time: str, tie: str, carry: list[str], unit: str = "hour") -> DataFrame:
    """Add ``previous``: ``carry`` of the row before this one of the same key, by ``time``, then ``tie``.

    A key may hold a large share of all rows, so its history is cut into stretches of one
    ``unit`` of time. Rows look back within their stretch. The first row of a stretch takes
    the last row of the nearest stretch before it, which is kept once per stretch.
    """
    cut = rows.withColumn("_stretch", F.date_trunc(unit, time))
    kept = F.struct(*carry)
    last = cut.groupBy(key, "_stretch").agg(F.max_by(kept, F.struct(time, tie)).alias("_last"))
    before = last.select(key, "_stretch", F.lag("_last").over(Window.partitionBy(key).orderBy("_stretch")).alias("_before"))
    within = F.lag(kept).over(Window.partitionBy(key, "_stretch").orderBy(time, tie))
    return (cut.withColumn("_within", within).join(before, [key, "_stretch"])
            .withColumn("previous", F.coalesce("_within", "_before")).drop("_stretch", "_within", "_before"))


def ingredient_changes(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, previous_page_id, added, removed) for each fetch that lists other
    ingredients than the fetch before it. Fetches without ingredients are passed over."""
    # The rows are read twice below; they are stored first, so that every page is parsed once.
    shared_root(pages.sparkSession)
    listed = page_ingredients(pages).checkpoint(eager=True)
    history = with_previous(listed, "url", "fetched_at", "page_id", ["page_id", "ingredients"])
    old = F.col("previous.ingredients")
    return history.where(F.col("ingredients") != old).select(
        "page_id", "url", "fetched_at", F.col("previous.page_id").alias("previous_page_id"),
        F.array_except("ingredients", old).alias("added"), F.array_except(old, F.col("ingredients")).alias("removed"))
