"""Benchmark passages in training text, found with a positional inverted index.

Each benchmark passage is cut into windows of consecutive words. The index
stores, for the rarest terms of every window, where they stand in the
documents. Moving each position back by the term's place in its window gives
the start the window would have; starts on which the lists of the rarest terms
agree are then compared word for word with the document. Windows with a few
words put in between are found likewise, from starts that almost agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import ascii_lower, stored, whole_text
from larder.sources.tables import fresh_dir

WINDOW_WORDS = 13
# Lists intersected before the full comparison: the two rarest terms leave few false starts.
RAREST_TERMS = 2


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters (lower-cased) and characters outside ASCII."""
    return F.array_remove(F.split(ascii_lower(text), r"[\x00-/:-`{-\x7F]+"), "")


def phrase_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct window: ``phrase`` (words joined by blanks), ``n_terms``, ``items``.

    An item with fewer words than a window is one window; one without words has none.
    """
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), last))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(whole_text()).alias("words"))
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window_words).alias("terms"))
        .groupBy(F.array_join("terms", " ").alias("phrase"), F.size("terms").alias("n_terms"))
        .agg(F.collect_set("item_id").alias("items")))


def index_rarest_terms(docs: DataFrame, windows: DataFrame, work: str) -> DataFrame:
    """Write the postings of each window's rarest terms; return the starts they imply.

    The result has ``doc_id, phrase, n_terms, n_lists, place, start``. Windows
    with a term that no document holds are left out, since they cannot occur.
    """
    tokens = docs.select("doc_id", F.posexplode(words(whole_text())).alias("position", "term"))
    places = windows.select("phrase", "n_terms", F.posexplode(F.split("phrase", " ")).alias("place", "term"))
    counts = tokens.join(places.select("term").distinct(), "term").groupBy("term").count()
    # What follows is one row per benchmark window, whatever the number of documents.
    ranked = F.slice(F.array_sort(F.collect_list(F.struct("count", "place", "term"))), 1, RAREST_TERMS)
    rarest = stored(
        places.join(counts, "term").groupBy("phrase", "n_terms")
        .agg(F.count(F.lit(1)).alias("found"), ranked.alias("rare")).where("found = n_terms")
        .select("phrase", "n_terms", F.size("rare").alias("n_lists"), F.explode("rare").alias("rare"))
        .select("phrase", "n_terms", "n_lists", "rare.place", "rare.term"), f"{work}/rarest")
    postings = stored(tokens.join(rarest.select("term").distinct(), "term"), f"{work}/postings")
    return (postings.join(rarest, "term")
            .withColumn("start", F.col("position") - F.col("place")).drop("term", "position"))


def _end_in_order(terms: Column, begin: Column, last: Column) -> Column:
    """Where the last of ``terms`` stands when each is the next one after the term before it.

    Looks at ``words`` from ``begin`` up to ``last``; NULL if a term is missing.
    """
    def follow(end: Column, term: Column) -> Column:
        step = F.array_position(F.slice("words", end + 2, F.greatest(last - end, F.lit(0))), term)
        return F.when(step > 0, end + step.cast("int"))

    return F.aggregate(terms, begin - 1, follow)


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slack: int = 2) -> DataFrame:
    """Benchmark windows whose words stand in order in a document, with up to ``slack`` words between them.

    Returns ``doc_id, phrase, items, start, spread``: the place of the first word
    and the number of words between. A spread of 0 is an exact phrase. Rows without
    a ``doc_id``, NULL and empty texts match nothing; repeated rows give one match.
    """
    work = fresh_dir(docs.sparkSession, "proximity")
    windows = stored(phrase_windows(benchmark), f"{work}/windows")
    starts = stored(index_rarest_terms(docs.dropna(subset=["doc_id"]), windows, work).select(
        "doc_id", "phrase", "n_terms", "n_lists", "place", "start",
        F.floor(F.col("start") / (slack + 1)).alias("cell")).distinct(), f"{work}/starts")
    # Words put in before a term move its start back by their number, so two starts of one match differ by at most slack.
    second = starts.select("doc_id", "phrase", F.col("place").alias("place_2"), F.col("start").alias("start_2"),
                           F.explode(F.array(F.col("cell"), F.col("cell") + 1)).alias("cell"))
    second = second.unionByName(starts.select("doc_id", "phrase", F.col("place").alias("place_2"),
                                              F.col("start").alias("start_2"), (F.col("cell") - 1).alias("cell")))
    near = (starts.where("n_lists > 1").join(second, ["doc_id", "phrase", "cell"])
            .where((F.col("place") < F.col("place_2")) & F.col("start_2").between(F.col("start"), F.col("start") + slack))
            .select("doc_id", "phrase", "n_terms", "start"))
    near = near.unionByName(starts.where("n_lists = 1").select(near.columns))
    begins = near.select("doc_id", "phrase", "n_terms", F.explode(
        F.sequence(F.greatest(F.col("start") - slack, F.lit(0)), F.col("start"))).alias("start")).where("start >= 0").distinct()
    found = begins.join(windows.select("phrase", "items"), "phrase").groupBy("doc_id").agg(
        F.collect_list(F.struct("phrase", "items", "n_terms", "start")).alias("begins"))
    matched = F.transform("begins", lambda b: F.struct(
        b["phrase"].alias("phrase"), b["items"].alias("items"), b["start"].alias("start"),
        F.when(F.get("words", b["start"]) == F.substring_index(b["phrase"], " ", 1),
               _end_in_order(F.split(b["phrase"], " "), b["start"], b["start"] + b["n_terms"] + slack - 1)
               - b["start"] - b["n_terms"] + 1).alias("spread")))
    return (docs.select("doc_id", words(whole_text()).alias("words")).join(found, "doc_id")
            .select("doc_id", F.inline(matched)).where(F.col("spread") <= slack).distinct())


def _with_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` as its ``text`` and the struct ``row`` of its other columns, with ``n_words, n_hit, items``."""
    others = [c for c in docs.columns if c.lower() != "text"]
    work = fresh_dir(docs.sparkSession, "contamination")
    windows = stored(phrase_windows(benchmark), f"{work}/windows")
    starts = index_rarest_terms(docs.dropna(subset=["doc_id"]), windows, work)
    agreed = (starts.where("start >= 0").groupBy("doc_id", "phrase", "n_terms", "start")
              .agg(F.countDistinct("place").alias("lists"), F.first("n_lists").alias("n_lists"))
              .where("lists = n_lists"))
    found = (agreed.join(windows.select("phrase", "items"), "phrase")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_terms", "phrase", "items")).alias("starts")))
    exact = F.filter("starts", lambda s: F.array_join(
        F.slice(F.col("words"), s["start"] + 1, s["n_terms"]), " ") == s["phrase"])
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["n_terms"] - 1)))
    items = F.flatten(F.transform("matches", lambda m: m["items"]))
    return (
        docs.select("doc_id", "text", F.struct(*others).alias("row")).join(found, "doc_id", "left")
        .select("row", "text", words(whole_text()).alias("words"),
                F.coalesce("starts", F.array().cast(found.schema["starts"].dataType)).alias("starts"))
        .select("row", "text", F.size("words").cast("long").alias("n_words"), exact.alias("matches"))
        .select("row", "text", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(items)).alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words lie inside benchmark windows, and of which items.

    Returns ``doc_id, n_words, n_hit, items`` (distinct ids, sorted as text).
    NULL and empty texts have no words. Repeated rows are answered alike, rows
    without a ``doc_id`` have no hits, and without benchmark rows nothing is hit.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark).select("row.doc_id", "n_words", "n_hit", "items")


def contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    rows = _with_matches(docs, benchmark).where(~contaminated())
    return rows.select(
        *["text" if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns])
