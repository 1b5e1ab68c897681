"""Dietary search over the catalog: join, filters and projection.

A search pairs every product with every branch of its chain and keeps the
pairs that meet all given criteria (AND). Criteria are optional; a NULL or NaN
in a tested column fails the test. Item-level filters run before the join so
that Parquet sees the pushed-down bounds. Spark broadcasts the branch table as long
as its size on disk is small; beyond that it splits the skewed chains of a shuffle join.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from typing import Any, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from larder.functions.labels import parse_label_text, tidy_label_array
from larder.functions.text import is_blank, parse_threshold, usable_number
from larder.operators import request_index as RI

# Upper bounds the form offers, in result-column order; protein is the only lower bound.
MAX_NUTRIENTS = ["calories", "trans_fat", "tot_fat", "sodium", "tot_carhy", "sugars"]
MIN_NUTRIENTS = ["protein"]
# Result order of constrained nutrients.
NUTRIENT_ORDER = ["calories", "trans_fat", "tot_fat", "sodium", "tot_carhy", "protein", "sugars"]
CRITERIA_KEYS = NUTRIENT_ORDER + [
    "product_name", "store_name", "labels", "contains", "not_contain", "zipcode"
]


def _is_blank_value(v: Any) -> bool:
    if v is None:
        return True
    if isinstance(v, str):
        return v.strip() == ""
    if isinstance(v, float) and math.isnan(v):
        return True
    return False


def _number(key: str, v: Any) -> float:
    if isinstance(v, bool):
        raise ValueError(f"{key}: {v!r} is not a number")
    if isinstance(v, (int, float)):
        return float(v)
    text = str(v).strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        raise ValueError(f"{key}: {v!r} is not a number")
    return float(text)


def split_words(text: str | None) -> list[str]:
    """Lower-cased words between runs of white space."""
    return [w.lower() for w in (text or "").split()]


def split_ingredient_words(text: str | None) -> list[str]:
    """White-space words with outer commas stripped; empty words dropped."""
    out = []
    for w in (text or "").split():
        w = w.strip(",")
        if w:
            out.append(w.lower())
    return out


@dataclass(frozen=True)
class Criteria:
    """One search request; every field is optional and blanks count as absent."""

    bounds_max: Mapping[str, float] = field(default_factory=dict)
    bounds_min: Mapping[str, float] = field(default_factory=dict)
    name_words: tuple[str, ...] = ()
    chains: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    not_contain: tuple[str, ...] = ()
    zipcode: str | None = None

    @classmethod
    def from_mapping(cls, args: Mapping[str, Any]) -> "Criteria":
        unknown = set(args) - set(CRITERIA_KEYS)
        if unknown:
            raise ValueError(f"unknown criteria: {sorted(unknown)}")
        given = {k: v for k, v in args.items() if not _is_blank_value(v)}
        bmax = {k: _number(k, given[k]) for k in MAX_NUTRIENTS if k in given}
        bmin = {k: _number(k, given[k]) for k in MIN_NUTRIENTS if k in given}
        chains = given.get("store_name") or ()
        chains = tuple(c for c in ([chains] if isinstance(chains, str) else chains) if not _is_blank_value(c))
        labels, wanted = [], given.get("labels") or ()
        for lab in [wanted] if isinstance(wanted, str) else wanted:
            if _is_blank_value(lab):
                continue
            norm = lab.lower().replace("_", " ").replace("-", " ").strip()
            if norm and norm not in labels:
                labels.append(norm)
        zipcode = given.get("zipcode")
        return cls(
            bounds_max=bmax,
            bounds_min=bmin,
            name_words=tuple(split_words(given.get("product_name"))),
            chains=chains,
            labels=tuple(labels),
            contains=tuple(split_ingredient_words(given.get("contains"))),
            not_contain=tuple(split_ingredient_words(given.get("not_contain"))),
            zipcode=str(zipcode) if zipcode is not None else None,
        )

    def is_empty(self) -> bool:
        return not (
            self.bounds_max or self.bounds_min or self.name_words or self.chains
            or self.labels or self.contains or self.not_contain or self.zipcode
        )


# ---------------------------------------------------------------- filters


def with_label_array(items: DataFrame, col: str = "labels") -> DataFrame:
    """Replace the label text of catalog rows by the tidy label array.

    Catalogs built by this library already hold arrays; those are only tidied.
    """
    if isinstance(items.schema[col].dataType, ArrayType):
        return items.withColumn(col, tidy_label_array(F.col(col)))
    return items.withColumn(col, parse_label_text(col))


def nutrient_max_condition(bounds: Mapping[str, float]) -> Column:
    cond = F.lit(True)
    for name, bound in bounds.items():
        if name not in MAX_NUTRIENTS:
            raise ValueError(f"{name} has no upper-bound filter")
        c = F.col(name)
        cond = cond & (c <= F.lit(float(bound))) & usable_number(c)
    return cond


def filter_nutrient_max(df: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    """Inclusive upper bounds; NULL or NaN in a bounded column drops the row."""
    return df.where(nutrient_max_condition(bounds))


def nutrient_min_condition(bounds: Mapping[str, float]) -> Column:
    cond = F.lit(True)
    for name, bound in bounds.items():
        if name not in MIN_NUTRIENTS:
            raise ValueError(f"{name} has no lower-bound filter")
        c = F.col(name)
        cond = cond & (c >= F.lit(float(bound))) & usable_number(c)
    return cond


def filter_nutrient_min(df: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    """Inclusive lower bound on protein; NULL and NaN fail."""
    return df.where(nutrient_min_condition(bounds))


def labels_condition(labels: list[str] | tuple[str, ...], col: str = "labels") -> Column:
    """The label array holds every requested label as a whole label."""
    cond = F.lit(True)
    for lab in labels:
        cond = cond & F.coalesce(F.array_contains(F.col(col), F.lit(lab)), F.lit(False))
    return cond


def filter_labels(df: DataFrame, labels: list[str], col: str = "labels") -> DataFrame:
    """Rows whose (already parsed) label array has all requested labels."""
    wanted = Criteria.from_mapping({"labels": list(labels)}).labels
    return df.where(labels_condition(wanted, col))


def name_words_condition(words: tuple[str, ...] | list[str], col: str = "name") -> Column:
    low = F.lower(F.col(col))
    cond = F.lit(True)
    for w in words:
        cond = cond & low.contains(F.lit(w))
    return F.coalesce(cond, F.lit(False)) if words else cond


def filter_name_words(df: DataFrame, text: str, col: str = "name") -> DataFrame:
    """Each white-space word of ``text`` is a literal, case-blind substring of the name."""
    return df.where(name_words_condition(split_words(text), col))


def chains_condition(names: tuple[str, ...] | list[str], col: str = "store") -> Column:
    return F.col(col).isin(list(names)) if names else F.lit(True)


def filter_chains(df: DataFrame, names: list[str], col: str = "store") -> DataFrame:
    """The chain equals one of the non-blank names exactly."""
    kept = [n for n in names if not _is_blank_value(n)]
    return df.where(chains_condition(kept, col))


def zip_prefix(zipcode: str) -> str:
    return zipcode[:-1]


def zip_condition(zipcode: str | None, col: str = "zipcode") -> Column:
    if zipcode is None:
        return F.lit(True)
    return F.coalesce(F.col(col).startswith(F.lit(zip_prefix(zipcode))), F.lit(False))


def filter_zip_prefix(df: DataFrame, zipcode: str, col: str = "zipcode") -> DataFrame:
    """Branches whose ZIP starts with the given ZIP less its last character."""
    return df.where(zip_condition(zipcode, col))


def contains_condition(words, col: str = "ingred") -> Column:
    if not words:
        return F.lit(True)
    low = F.lower(F.col(col))
    cond = low.isNotNull()
    for w in words:
        cond = cond & low.contains(F.lit(w))
    return F.coalesce(cond, F.lit(False))


def filter_contains(df: DataFrame, text: str, col: str = "ingred") -> DataFrame:
    """Every ingredient word is a substring of the known ingredients."""
    return df.where(contains_condition(split_ingredient_words(text), col))


def not_contains_condition(words, col: str = "ingred") -> Column:
    if not words:
        return F.lit(True)
    low = F.lower(F.col(col))
    cond = low.isNotNull()
    for w in words:
        cond = cond & ~low.contains(F.lit(w))
    return F.coalesce(cond, F.lit(False))


def filter_not_contains(df: DataFrame, text: str, col: str = "ingred") -> DataFrame:
    """No ingredient word is a substring; unknown ingredients are excluded."""
    return df.where(not_contains_condition(split_ingredient_words(text), col))


# ---------------------------------------------------------------- join and projection


def join_product_stores(items: DataFrame, branches: DataFrame) -> DataFrame:
    """Every item paired with every branch whose name equals its store exactly."""
    b = branches.select(
        F.col("id").alias("store_id"),
        F.col("name").alias("store_name"),
        F.col("address").alias("store_address"),
        "zipcode",
    )
    return items.join(b, items["store"] == b["store_name"], "inner")


def given_keys(criteria: Criteria) -> set[str]:
    """Names of the criteria a request actually gives."""
    keys = set(criteria.bounds_max) | set(criteria.bounds_min)
    for key, value in (("product_name", criteria.name_words), ("store_name", criteria.chains),
                       ("labels", criteria.labels), ("contains", criteria.contains),
                       ("not_contain", criteria.not_contain), ("zipcode", criteria.zipcode)):
        if value:
            keys.add(key)
    return keys


def project_result(pairs: DataFrame, given: Criteria | set[str] | list[str]) -> DataFrame:
    """The base columns, then constrained nutrients, then ZIP and ingredients if asked.

    ``given`` is a request or just the names of the criteria it gives.
    """
    keys = given_keys(given) if isinstance(given, Criteria) else set(given)
    unknown = keys - set(CRITERIA_KEYS)
    if unknown:
        raise ValueError(f"unknown criteria: {sorted(unknown)}")
    cols = [
        F.col("id").alias("product_id"),
        "store_id",
        F.col("name").alias("product_name"),
        "store_name",
        "store_address",
    ]
    cols += [n for n in NUTRIENT_ORDER if n in keys]
    if "zipcode" in keys:
        cols.append("zipcode")
    if "contains" in keys or "not_contain" in keys:
        cols.append("ingred")
    return pairs.select(*cols)


def item_condition(c: Criteria) -> Column:
    return (
        chains_condition(c.chains)
        & nutrient_max_condition(c.bounds_max)
        & nutrient_min_condition(c.bounds_min)
        & labels_condition(c.labels)
        & name_words_condition(c.name_words)
        & contains_condition(c.contains)
        & not_contains_condition(c.not_contain)
    )


def search(items: DataFrame, branches: DataFrame, criteria: Criteria | Mapping[str, Any]) -> DataFrame:
    """Answer one request over catalog items (label text) and branches.

    No criteria gives no rows, with the base columns only.
    """
    if not isinstance(criteria, Criteria):
        criteria = Criteria.from_mapping(criteria)
    if criteria.labels:
        items = with_label_array(items)
    kept_items = items.where(item_condition(criteria))
    kept_branches = branches
    if criteria.chains:
        kept_branches = kept_branches.where(F.col("name").isin(list(criteria.chains)))
    kept_branches = kept_branches.where(zip_condition(criteria.zipcode))
    result = project_result(join_product_stores(kept_items, kept_branches), criteria)
    if criteria.is_empty():
        return result.limit(0)
    return result


def count_results(result: DataFrame) -> DataFrame:
    """Number of item and branch pairs, not distinct products."""
    return result.agg(F.count(F.lit(1)).cast("long").alias("num_results"))


# ---------------------------------------------------------------- request tables


def match_requests(requests: DataFrame, index: RI.CatalogIndex) -> DataFrame:
    """(request_id, product_id, store_id) for logged requests over an indexed catalog."""
    return RI.answer_requests(RI.request_criteria(requests, MAX_NUTRIENTS, MIN_NUTRIENTS), index, NUTRIENT_ORDER)


def index_catalog(items: DataFrame, branches: DataFrame) -> RI.CatalogIndex:
    """The catalog in the form that :func:`match_requests` searches, to be made once for many calls."""
    return RI.index_catalog(items, branches, NUTRIENT_ORDER)


def search_batch(items: DataFrame, branches: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged request in one job."""
    return match_requests(requests, index_catalog(items, branches))


def relax_empty_requests(items: DataFrame, branches: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, criterion, pairs): which single criterion to drop where a request found nothing."""
    criteria = RI.request_criteria(requests, MAX_NUTRIENTS, MIN_NUTRIENTS)
    return RI.relaxations(criteria, index_catalog(items, branches), NUTRIENT_ORDER)


def validate_requests(requests: DataFrame) -> DataFrame:
    """(request_id, field, value) for non-blank thresholds that are not plain numbers."""
    r = requests.dropDuplicates(["request_id"])
    stacked = r.select(
        "request_id",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
            for f in NUTRIENT_ORDER
        ])).alias("kv"),
    ).select("request_id", "kv.field", "kv.value")
    return stacked.where(~is_blank("value") & parse_threshold("value").isNull())
