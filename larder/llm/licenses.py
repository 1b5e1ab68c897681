"""Licences of files: notices by TF-IDF cosine, the rest from the nearest folder above.

Lines, passages and whole files are compared as sparse TF-IDF vectors with the short
notices below and with the headers and licence texts of the folder ``notices``.
A file without a notice of its own takes the licence of the nearest folder above it
that holds a licence file.
"""

from __future__ import annotations

from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import ascii_lower, stored, whole_text
from larder.sources.tables import fresh_dir

# Short notices by which files name common licences, under their SPDX identifiers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
SIMILARITY = 0.8


def _words(text: Column) -> Column:
    """Words and version numbers in order, ASCII letters lower-cased."""
    return F.array_remove(F.split(ascii_lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), "")


def _literal(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _squares(terms: Column) -> Column:
    """Squared length of the vector of ``terms``, each of which ends in its squared weight."""
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + F.substring_index(term, " ", -1).cast("double"))


def _rarest(squares: dict[str, float], spare: float) -> list[str]:
    """The heaviest terms, so many that the rest weighs too little to be similar by itself."""
    terms = sorted(squares, key=squares.get, reverse=True)
    n = 0
    while n < len(terms) and spare >= 0:
        spare, n = spare - squares[terms[n]], n + 1
    return terms[:n]


def find_notices(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``path, license, similarity``: the best notice of each file that has one.

    Compared are every line, the whole file, and passages as long as the notice. Those
    begin at each word that the notice has too, or, for notices of more than 127 words,
    at every 64th part of their length. NULL text counts as empty. Files without a path
    are grouped as one; rows that repeat a path give the best notice of all of them.
    """
    spark = files.sparkSession
    blocks = [(p.stem.split("_")[0], p.read_text()) for p in sorted((Path(__file__).parent / "notices").glob("*.txt"))]
    notices = spark.createDataFrame(NOTICES + blocks, "license string, notice string").select(
        "license", _words(F.col("notice")).alias("words")).collect()
    vocabulary = sorted({t for n in notices for t in n["words"]})
    # One count per word of the notices, over all lines of all files; "" counts the lines.
    known = F.broadcast(spark.createDataFrame([(t,) for t in ["", *vocabulary]], "term string"))
    line_terms = F.array_distinct(F.concat(F.array(F.lit("")), _words(F.col("line"))))
    counts = (files.select(F.explode(F.split(whole_text(), "\n")).alias("line"))
              .select(F.explode_outer(line_terms).alias("term")).join(known, "term").groupBy("term").count())
    n_lines = {r["term"]: r["count"] for r in counts.collect()}
    total = n_lines.get("", 0)
    squares = {t: (log((total + 1) / (n_lines.get(t, 0) + 1)) + 1) ** 2 for t in vocabulary}
    # Words of no notice weigh as much as the rarest.
    rare = repr((log(total + 1.0) + 1) ** 2)
    weighted = F.map_from_arrays(_literal(vocabulary), F.split(F.lit("\n".join(f"{t} {squares[t]!r}" for t in vocabulary)), "\n"))

    templates = []
    for n in notices:
        own = {t: squares[t] for t in n["words"]}
        whole = sum(own.values())
        # The cosine is at most the root of the shared part of the notice's squared length.
        least = similarity ** 2 * whole * (1 - 1e-9)
        templates.append(F.struct(
            F.lit(n["license"]).alias("license"), _literal(_rarest(own, whole - least)).alias("rarest"),
            F.split(F.lit("\n".join(f"{t} {own[t]!r}" for t in own)), "\n").alias("terms"),
            F.lit(len(n["words"])).alias("n_words"), F.lit(whole).alias("squared"), F.lit(least).alias("least")))
    present = F.array_intersect(_words(whole_text()), _literal(vocabulary))
    fitting = F.transform(F.array(present), lambda terms: F.filter(
        F.array(*templates), lambda n: F.arrays_overlap(n["rarest"], terms)))[0]

    def shares(terms: Column) -> Column:
        return _squares(F.array_intersect(F.col("notice.terms"), terms)) >= F.col("notice.least")

    weigh = F.transform(F.split(whole_text(), "\n"), lambda line: F.transform(
        _words(line), lambda w: F.coalesce(weighted[w], F.concat(w, F.lit(f" {rare}")))))
    close = (files.select("path", "text", fitting.alias("notices")).where(F.size("notices") > 0)
             .select("path", "notices", weigh.alias("lines")).withColumn("words", F.flatten("lines"))
             .select("path", "lines", "words", F.explode("notices").alias("notice")).where(shares(F.col("words"))))
    n_words = F.col("notice.n_words")
    step = F.greatest(F.lit(1), F.floor(n_words / 64)).cast("int")
    starts = F.filter(F.sequence(F.lit(1), F.size("words"), step), lambda i: (step > 1) | F.array_contains(
        F.col("notice.terms"), F.element_at("words", i)))
    passages = F.concat(F.col("lines"), F.array("words"), F.transform(starts, lambda i: F.slice("words", i, n_words)))
    similar = F.filter(F.transform(passages, F.array_distinct), shares)
    cosines = F.transform(similar, lambda terms: _squares(F.array_intersect(F.col("notice.terms"), terms))
                          / F.sqrt(_squares(terms) * F.col("notice.squared")))
    return (close.select("path", F.col("notice.license").alias("license"), F.array_max(cosines).alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("best"))
            .select("path", "best.license", "best.similarity"))


def scan_licenses(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``path, license, similarity, found_in`` for every file (``path, text``).

    ``found_in`` is the file itself or the folder whose licence it takes. Files
    without either have NULLs. NULL text counts as empty; files without a path
    have no licence. Of equally good notices the last by name is taken. Rows that
    repeat a path each give a row. Other columns are ignored.
    """
    work = fresh_dir(files.sparkSession, "licenses")
    own = stored(find_notices(files.where("path IS NOT NULL"), similarity), f"{work}/notices")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder"))
               .agg(F.max(F.struct("similarity", "license")).alias("above")))
    # Each folder looks upwards once, for all the files in it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
               .select(F.col("folder").alias("start"), F.explode(F.array_distinct(above)).alias("folder"))
               .join(folders, "folder").groupBy("start")
               .agg(F.max_by(F.struct("folder", "above.license", "above.similarity"), F.length("folder")).alias("above")))
    return (files.select("path", folder.alias("start")).join(own, "path", "left").join(nearest, "start", "left")
            .select("path", F.coalesce("license", "above.license").alias("license"),
                    F.coalesce("similarity", "above.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above.folder")).alias("found_in")))
