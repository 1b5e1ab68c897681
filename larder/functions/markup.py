"""JVM-side expressions over raw markup: start tags, attributes, hosts.

Flat lookups (every anchor of a class, an attribute value, a script body)
need no tree, so they run as regular expressions inside whole-stage codegen
and never leave the JVM. Attribute values are returned exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col_of


def start_tags(html: str | Column, tag: str) -> Column:
    """Every start tag ``<tag ...>`` of the page, in document order (any case)."""
    return F.regexp_extract_all(F.coalesce(col_of(html), F.lit("")),
                                F.lit(rf"(?i)<{tag}(?=[\s/>])[^>]*>"), 0)


def any_start_tags(html: str | Column) -> Column:
    return F.regexp_extract_all(F.coalesce(col_of(html), F.lit("")),
                                F.lit(r"<[A-Za-z][A-Za-z0-9-]*(?=[\s/>])[^>]*>"), 0)


def attr(tag: Column, name: str) -> Column:
    """The value of attribute ``name`` in a start tag, as written; NULL when absent."""
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))"""
    value = F.concat(F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2),
                     F.regexp_extract(tag, pattern, 3))
    return F.when(tag.rlike(pattern), value)


def has_class(tag: Column, name: str) -> Column:
    """The tag's class attribute lists ``name`` among its space-separated names."""
    classes = F.split(F.coalesce(attr(tag, "class"), F.lit("")), r"\s+")
    return F.array_contains(classes, F.lit(name))


def element_bodies(html: str | Column, tag: str) -> Column:
    """Raw inner markup of each ``<tag>...</tag>`` (no nesting of the same tag)."""
    return F.regexp_extract_all(F.coalesce(col_of(html), F.lit("")),
                                F.lit(rf"(?is)<{tag}(?=[\s>])[^>]*>(.*?)</{tag}\s*>"), 1)


def host(url: str | Column) -> Column:
    return F.lower(F.regexp_extract(col_of(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
