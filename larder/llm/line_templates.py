"""Lines that follow a template common to many documents, found with a log-template tree.

The tree has a fixed depth: a line goes to the branch of its token count, then to
the leaf of its leading tokens. Tokens with digits are taken as variable and count
as equal. Within a leaf the most frequent line is a template, and lines that agree
with it in most places belong to it; where they differ the template is variable too.
The most frequent line left over is the next template, and so on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.texts import stored, whole_text
from larder.sources.tables import fresh_dir

LEADING_TOKENS = 2
SIMILARITY = 0.7
MIN_DOCUMENTS = 5
VARIABLE = "<*>"
LINES_PER_TURN = 128  # the most frequent lines of a leaf that are searched for templates at once


def _masked(line: Column) -> Column:
    """The line's tokens joined by single blanks, those with digits replaced by ``<*>``."""
    return F.trim(F.regexp_replace(F.regexp_replace(line, r"\S*\d\S*", VARIABLE), r"\s+", " "))


def _alike(tokens: Column, centre: Column, similarity: float) -> Column:
    """Whether two lines of one leaf have the same token in enough places."""
    same = F.filter(F.zip_with(tokens, centre, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) >= similarity * F.size(tokens)


def _leaf_templates(variants: DataFrame, min_documents: int, similarity: float, work: str) -> DataFrame:
    """``line_hash, template`` for the lines (``leaf, line, count``) that a template of their leaf takes.

    Each turn finds the templates among the most frequent lines left in every leaf
    and takes out the lines that belong to them. A leaf is done when its remaining
    lines are in too few documents together.
    """
    full = F.sum("count") >= min_documents
    leaves = variants.groupBy("leaf").agg(full.alias("full"), F.count("*").alias("n")).where("full AND n > 1")
    left = stored(variants.join(leaves, "leaf", "left_semi")
                  .select("leaf", "line", "count", F.split("line", " ").alias("tokens")), f"{work}/turn0")
    first = Window.partitionBy("leaf").orderBy(F.desc("count"), F.desc("line"))
    none = F.array().cast("array<struct<place:int,line:string,tokens:array<string>>>")
    taken, turn = [], 0
    while not left.isEmpty():
        turn += 1
        centres = (left.withColumn("place", F.row_number().over(first)).where(F.col("place") <= LINES_PER_TURN)
                   .groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("place", "line", "tokens"))).alias("top"))
                   .select("leaf", F.aggregate("top", none, lambda found, line: F.when(
                       F.exists(found, lambda c: _alike(line["tokens"], c["tokens"], similarity)), found)
                       .otherwise(F.concat(found, F.array(line)))).alias("centres")))
        own = F.filter("centres", lambda c: _alike(F.col("tokens"), c["tokens"], similarity))
        done = stored(left.join(centres, "leaf").select("leaf", "line", "count", "tokens", F.get(own, F.lit(0))["line"].alias("template")),
                      f"{work}/turn{turn}")
        taken.append(done.where("template IS NOT NULL"))
        left = done.where("template IS NULL").drop("template")
        left = left.join(left.groupBy("leaf").agg(full.alias("full")).where("full"), "leaf", "left_semi")
    taken = taken or [left.withColumn("template", F.col("line"))]
    return reduce(DataFrame.union, taken).select(F.xxhash64("line").alias("line_hash"), F.xxhash64("template").alias("template"))


def drop_template_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` without lines whose template recurs in enough documents.

    Templates in at least ``min_documents`` different documents are dropped
    wherever they occur. Blank lines stay. NULL counts as empty text, which has
    one (blank) line. Rows that share a ``doc_id`` count as one document when
    templates are counted; rows without one keep all their lines.
    """
    work = fresh_dir(docs.sparkSession, "templates")
    split = F.split(whole_text(), "\n")
    lines = (docs.where("doc_id IS NOT NULL")
             .select("doc_id", F.explode(F.array_distinct(F.transform(split, _masked))).alias("line"))
             .where("line != ''"))
    tokens = F.split("line", " ")
    variants = stored(lines.groupBy("line").count()
                      .withColumn("leaf", F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS))), f"{work}/variants")
    templates = _leaf_templates(variants, min_documents, similarity, work)
    # A line that no template takes is a template of its own.
    members = stored(lines.select("doc_id", F.xxhash64("line").alias("line_hash")).join(templates, "line_hash", "left")
                     .withColumn("template", F.coalesce("template", "line_hash")), f"{work}/members")
    recurring = (members.select("doc_id", "template").distinct().groupBy("template").count()
                 .where(F.col("count") >= min_documents).select("template"))
    dropped = (members.join(recurring, "template").groupBy("doc_id")
               .agg(F.collect_set("line_hash").alias("dropped")))
    kept = F.filter("lines", lambda line: F.col("dropped").isNull() | ~F.array_contains("dropped", F.xxhash64(_masked(line))))
    return (docs.select("doc_id", "text").join(dropped, "doc_id", "left")
            .select("doc_id", split.alias("lines"), "dropped")
            .select("doc_id", "lines", kept.alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))
