"""The crawl frontier: product pages that listings name but no usable fetch covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import links as L
from larder.operators.pages import fetch_fault

PANEL_ITEM_URL = L.PANEL_DOMAIN + "shop/product-details.items/item_"


def listed_product_urls(pages: DataFrame) -> DataFrame:
    """(url, store): every product page that a stored listing of the three chains names."""
    items = L.extract_item_ids(pages).select(F.concat(F.lit(PANEL_ITEM_URL), "item_id").alias("url"))
    chains = {"Green Basket": L.card_work_list(pages), "Maple Market": items,
              "Harbor Pantry": L.extract_post_links(pages, max_page=None)}
    every = [urls.select("url", F.lit(chain).alias("store")) for chain, urls in chains.items()]
    return every[0].unionByName(every[1]).unionByName(every[2]).distinct()


def plan_recrawl(pages: DataFrame) -> DataFrame:
    """(url, store, attempts, last_status, last_tried) of listed pages without a usable fetch.

    The latest fetch is the one with the largest ``fetched_at``, then ``page_id``.
    """
    latest = F.max(F.struct("fetched_at", "page_id", "http_status"))
    history = pages.select("url", "fetched_at", "page_id", "http_status", fetch_fault().isNull().alias("usable")).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), latest.alias("latest"), F.max("usable").alias("usable"))
    return listed_product_urls(pages).join(history, "url", "left").where(~F.coalesce("usable", F.lit(False))).select(
        "url", "store", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("latest.http_status").alias("last_status"), F.col("latest.fetched_at").alias("last_tried"))
