"""One job per named query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables of ``tables_dir`` (``<name>.parquet``), runs
the operators, and returns a lazy DataFrame. Jobs that must persist results
(catalog tables, quarantine, streaming sinks) write below the session's shared
checkpoint folder. Parameters that a data team would set per run are keyword
arguments with the everyday values as defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import clean as C
from larder.operators import ingredients as I
from larder.operators import labels as LB
from larder.operators import links as L
from larder.operators import nutrients as N
from larder.operators import pages as PG
from larder.operators import products as P
from larder.operators import search as S
from larder.operators import stores as ST
from larder.operators.recrawl import plan_recrawl as plan_next_crawl
from larder.plans import catalog
from larder.sources.csv_feed import read_feed_csv, write_feed_csv, write_shard_files
from larder.sources.tables import fresh_dir, read_table, table_path
from larder.streaming import jobs as streams

# The popular request: organic, at most 300 calories, at least 5 g protein,
# with sugar, without wheat, near 60615.
FLAGSHIP_REQUEST = {
    "labels": ["organic"],
    "calories": 300,
    "protein": 5,
    "contains": "sugar",
    "not_contain": "wheat",
    "zipcode": "60615",
}


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_items")


def _branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_branches")


# ---------------------------------------------------------------- search


def join_product_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = S.join_product_stores(_items(spark, tables_dir), _branches(spark, tables_dir))
    return pairs.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("store").alias("chain"),
        "store_id",
        "store_address",
        "zipcode",
    )


def filter_nutrient_max(spark: SparkSession, tables_dir: str,
                        bounds: dict | None = None) -> DataFrame:
    bounds = bounds or {"calories": 300, "sodium": 500}
    return S.filter_nutrient_max(_items(spark, tables_dir), bounds).select(
        "id", "name", "calories", "sodium")


def filter_nutrient_min(spark: SparkSession, tables_dir: str, protein: float = 5) -> DataFrame:
    return S.filter_nutrient_min(_items(spark, tables_dir), {"protein": protein}).select(
        "id", "name", "protein")


def filter_labels(spark: SparkSession, tables_dir: str,
                  labels: tuple[str, ...] = ("organic", "dairy free")) -> DataFrame:
    items = S.with_label_array(_items(spark, tables_dir))
    return S.filter_labels(items, list(labels)).select("id", "name", "labels")


def filter_name_words(spark: SparkSession, tables_dir: str, text: str = "organic  SOUP") -> DataFrame:
    return S.filter_name_words(_items(spark, tables_dir), text).select("id", "name")


def filter_chains(spark: SparkSession, tables_dir: str,
                  names: tuple[str, ...] = ("Green Basket", "Maple Market")) -> DataFrame:
    return S.filter_chains(_items(spark, tables_dir), list(names)).select("id", "name", "store")


def filter_zip_prefix(spark: SparkSession, tables_dir: str, zipcode: str = "60615") -> DataFrame:
    return S.filter_zip_prefix(_branches(spark, tables_dir), zipcode).select(
        "id", "name", "address", "zipcode")


def filter_contains(spark: SparkSession, tables_dir: str, text: str = "Whole Milk, sugar") -> DataFrame:
    return S.filter_contains(_items(spark, tables_dir), text).select("id", "name", "ingred")


def filter_not_contains(spark: SparkSession, tables_dir: str, text: str = "wheat peanuts") -> DataFrame:
    return S.filter_not_contains(_items(spark, tables_dir), text).select("id", "name", "ingred")


def search_flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = S.search(_items(spark, tables_dir), _branches(spark, tables_dir), FLAGSHIP_REQUEST)
    return result.select(
        "product_id", "product_name", "store_id", "store_name", "store_address",
        "calories", "protein", "zipcode", "ingred",
    )


def search(spark: SparkSession, tables_dir: str, request: dict | None = None) -> DataFrame:
    request = request or {
        "product_name": "soup",
        "store_name": ["Green Basket", "Maple Market"],
        "tot_carhy": 45,
        "sugars": 20,
        "labels": ["vegan"],
        "not_contain": "milk",
    }
    return S.search(_items(spark, tables_dir), _branches(spark, tables_dir), request)


def project_result(spark: SparkSession, tables_dir: str,
                   given: tuple[str, ...] = ("calories", "protein", "zipcode", "contains")) -> DataFrame:
    """Result columns for a set of given criteria, over the unfiltered pairs."""
    pairs = S.join_product_stores(_items(spark, tables_dir), _branches(spark, tables_dir))
    return S.project_result(pairs, set(given))


def count_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.count_results(search_flagship(spark, tables_dir))


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.search_batch(_items(spark, tables_dir), _branches(spark, tables_dir),
                          read_table(spark, tables_dir, "search_requests"))


def relax_empty_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For logged requests that found nothing: which single criterion to drop, and what that gives."""
    return S.relax_empty_requests(_items(spark, tables_dir), _branches(spark, tables_dir),
                                  read_table(spark, tables_dir, "search_requests"))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.validate_requests(read_table(spark, tables_dir, "search_requests"))


# ---------------------------------------------------------------- feeds and cleaning


def conform_card_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_card_feed(read_table(spark, tables_dir, "card_feed"))


def merge_sources_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.merge_sources_by_priority(read_table(spark, tables_dir, "article_rows"))


def merge_item_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.merge_item_shards(read_table(spark, tables_dir, "panel_shards"))


def conform_article_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_article_rows(merge_sources_by_priority(spark, tables_dir))


def conform_panel_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_panel_shards(merge_item_shards(spark, tables_dir))


def union_product_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.union_product_feeds(
        read_table(spark, tables_dir, "article_rows"),
        read_table(spark, tables_dir, "card_feed"),
        read_table(spark, tables_dir, "panel_shards"),
    )


def drop_unnamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "card_feed")
    return C.drop_unnamed(feed, "product_name").select("row_index", "product_name")


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "card_feed")
    nullable = [c for c in feed.columns if c not in ("row_index", "store")]
    return C.blank_to_null(feed, nullable)


def _product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged product rows with a name, carrying their full order key."""
    rows = C.union_product_feeds(
        read_table(spark, tables_dir, "article_rows"),
        read_table(spark, tables_dir, "card_feed"),
        read_table(spark, tables_dir, "panel_shards"),
        with_part=True,
    )
    return rows.where(F.col("name").isNotNull())


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _product_rows(spark, tables_dir).select(*C.PRODUCT_ORDER)
    return C.assign_row_ids(rows, C.PRODUCT_ORDER, range_col="src_seq").select(
        "id", "source_rank", "src_seq")


def union_store_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.union_store_feeds(read_table(spark, tables_dir, "store_rows"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.check_constraints(_items(spark, tables_dir), _branches(spark, tables_dir))


def feed_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the card feed as headed CSV files and read them back as text."""
    feed = read_table(spark, tables_dir, "card_feed")
    path = fresh_dir(spark, "card_feed_csv")
    write_feed_csv(feed, path)
    return read_feed_csv(spark, path, feed.columns)


def catalog_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table cleaned from the three feeds, written with the store table."""
    return catalog.catalog_from_feeds(
        spark,
        read_table(spark, tables_dir, "article_rows"),
        read_table(spark, tables_dir, "card_feed"),
        read_table(spark, tables_dir, "panel_shards"),
        read_table(spark, tables_dir, "store_rows"),
        fresh_dir(spark, "catalog"),
    )


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table loaded from exported CSV files, beside the store table."""
    out = fresh_dir(spark, "loaded_catalog")
    files = catalog.export_catalog(_items(spark, tables_dir), _branches(spark, tables_dir), out + "/export")
    return catalog.load_catalog(spark, files, out)[0]


def merge_shard_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department files as the crawl leaves them, merged into one feed by item id."""
    out, shards = fresh_dir(spark, "shard_files"), read_table(spark, tables_dir, "panel_shards")
    write_shard_files(shards, out + "/departments")
    return catalog.merge_shard_files(spark, out + "/departments", [c for c in shards.columns if c != "shard"], out + "/merged")


def ingredient_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingredient_label_profile(_items(spark, tables_dir))


def catalog_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constraint report of the catalog cleaned from the feeds, as written.

    (table_name, id, rule) for each product or store row that breaks NOT NULL,
    the primary key or the chain reference in the written tables.
    """
    out = fresh_dir(spark, "catalog")
    catalog.catalog_from_feeds(
        spark,
        read_table(spark, tables_dir, "article_rows"),
        read_table(spark, tables_dir, "card_feed"),
        read_table(spark, tables_dir, "panel_shards"),
        read_table(spark, tables_dir, "store_rows"),
        out,
    )
    return spark.read.parquet(catalog.catalog_paths(out).violations).select(
        "table_name", "id", "rule")


def parse_catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_label_array(_items(spark, tables_dir)).select("id", "labels")


# ---------------------------------------------------------------- stored pages


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_pages")


def latest_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.latest_page_fetches(_pages(spark, tables_dir))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad fetches, written to a quarantine table and read back."""
    path = fresh_dir(spark, "quarantine")
    PG.quarantine_bad_pages(_pages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plan_recrawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_next_crawl(_pages(spark, tables_dir))


def ingredient_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingredient_changes(_pages(spark, tables_dir))


def extract_product_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_product_links(_pages(spark, tables_dir))


def collect_category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.collect_category_links(_pages(spark, tables_dir))


def expand_related_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir)
    return L.expand_related_links(L.collect_category_links(pages), pages)


def union_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.card_work_list(_pages(spark, tables_dir))


def extract_department_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_department_links(_pages(spark, tables_dir))


def extract_aisle_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_aisle_links(_pages(spark, tables_dir))


def extract_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_item_ids(_pages(spark, tables_dir))


def extract_post_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.extract_post_links(_pages(spark, tables_dir))


def select_article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.select_article_pages(_pages(spark, tables_dir))


def limit_links(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return L.limit_links(_pages(spark, tables_dir), n)


def extract_card_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_card_products(_pages(spark, tables_dir))


def extract_panel_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_panel_products(_pages(spark, tables_dir))


def extract_article_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_article_names(_pages(spark, tables_dir))


def split_article_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.split_article_sections(_pages(spark, tables_dir))


def parse_nutrient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.parse_nutrient_lines(_pages(spark, tables_dir))


def pivot_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.pivot_nutrients(_pages(spark, tables_dir))


def summarize_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.summarize_nutrients(_pages(spark, tables_dir))


def extract_prose_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.extract_prose_nutrients(_pages(spark, tables_dir))


def extract_prose_servings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.extract_prose_servings(_pages(spark, tables_dir))


# ---------------------------------------------------------------- stores


def extract_stores_jsonld(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.extract_stores_jsonld(_pages(spark, tables_dir))


def extract_stores_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.extract_stores_blocks(_pages(spark, tables_dir))


def extract_stores_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.extract_stores_address(_pages(spark, tables_dir))


# ---------------------------------------------------------------- labels


def extract_label_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.extract_label_lists(_pages(spark, tables_dir))


def label_by_badge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_by_badge(_pages(spark, tables_dir))


def label_by_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_by_facet(_pages(spark, tables_dir))


def label_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_by_name(read_table(spark, tables_dir, "article_rows"))


def label_by_fuzzy_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_by_fuzzy_match(read_table(spark, tables_dir, "article_rows"),
                                   read_table(spark, tables_dir, "diet_lists"))


def label_by_absent_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.label_by_absent_ingredients(read_table(spark, tables_dir, "article_rows"))


def merge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.merge_labels(read_table(spark, tables_dir, "article_rows"),
                           read_table(spark, tables_dir, "diet_lists"))


def products_from_label_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.products_from_label_lists(read_table(spark, tables_dir, "diet_lists"))


# ---------------------------------------------------------------- whole builds from pages


def build_card_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-chain feed rows, written as the chain's feed and read back."""
    path = fresh_dir(spark, "card_feed")
    catalog.build_card_catalog(_pages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_panel_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel-chain feed rows, written in shards by department and read back."""
    path = fresh_dir(spark, "panel_feed")
    catalog.build_panel_catalog(_pages(spark, tables_dir)).write.mode("overwrite") \
        .partitionBy("department").parquet(path)
    feed = spark.read.parquet(path)
    return feed.select(*[c for c in feed.columns if c != "department"])


def build_article_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article-chain feed rows, written and read back."""
    path = fresh_dir(spark, "article_feed")
    catalog.build_article_catalog(_pages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stores_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches from all store pages, written as the store feed and read back."""
    path = fresh_dir(spark, "store_feed")
    catalog.stores_from_pages(_pages(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_catalog_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store table built from stored store pages, numbered by chain and address."""
    return catalog.build_catalog_stores(spark, _pages(spark, tables_dir), fresh_dir(spark, "page_stores"))


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table built from stored pages, written with the store table."""
    return catalog.build_catalog(spark, _pages(spark, tables_dir), fresh_dir(spark, "page_catalog"))


def search_page_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popular request answered over the catalog built from stored pages.

    Pages go through extraction, labelling, merging and numbering into the
    written product and store tables, and the search runs on those tables.
    """
    out = fresh_dir(spark, "page_catalog")
    product = catalog.build_catalog(spark, _pages(spark, tables_dir), out)
    _, store = catalog.read_catalog(spark, out)
    return S.search(product, store, FLAGSHIP_REQUEST).select(
        "product_id", "product_name", "store_id", "store_name", "store_address",
        "calories", "protein", "zipcode", "ingred",
    )


# ---------------------------------------------------------------- streams


def search_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers appended by the request stream over the logged requests."""
    work = fresh_dir(spark, "request_stream")
    schema = spark.read.parquet(table_path(tables_dir, "search_requests")).schema
    streams.answer_request_stream(
        spark, streams.stored_table_source(table_path(tables_dir, "search_requests")), schema,
        _items(spark, tables_dir), _branches(spark, tables_dir),
        out_dir=work + "/answers", checkpoint_dir=work + "/checkpoint")
    return streams.read_answers(spark, work + "/answers")


def upsert_panel_items_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table kept by the page stream, after all stored pages arrived."""
    work = fresh_dir(spark, "item_stream")
    schema = spark.read.parquet(table_path(tables_dir, "shop_pages")).schema
    streams.upsert_item_stream(spark, streams.stored_table_source(table_path(tables_dir, "shop_pages")), schema,
                               table_dir=work + "/items", checkpoint_dir=work + "/checkpoint")
    return streams.read_items(spark, work + "/items").select(*streams.ITEM_COLUMNS)
