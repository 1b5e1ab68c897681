"""Dietary label expressions.

Feeds store a label set as the text of a Python container (``{'vegan'}``,
``["gluten_free"]``, ``set()``, ``None``, ...). The catalog keeps it as a
sorted, distinct array of normalized labels, NULL when empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col_of, strip_ws

# Label vocabulary the article chain spells out in product names.
NAME_VOCABULARY = ["vegan", "gluten free", "kosher", "dairy free", "organic"]

# Ingredient keywords whose absence marks a product dairy free.
DAIRY_KEYWORDS = ["milk", "cream", "cheese", "curd", "custard", "rennet"]

_QUOTED_ITEM = r"""'[^']*'|"[^"]*\""""


def normalize_label(c: str | Column) -> Column:
    """Lower case, '_' and '-' as spaces, outer blanks trimmed."""
    return strip_ws(F.regexp_replace(F.lower(col_of(c)), r"[_-]", " "))


def tidy_label_array(arr: Column) -> Column:
    """Normalize every item, drop empties, sort and dedupe; NULL when empty."""
    items = F.filter(F.transform(arr, normalize_label), lambda x: x != F.lit(""))
    items = F.array_sort(F.array_distinct(items))
    return F.when(F.size(items) > 0, items)


def parse_label_text(c: str | Column) -> Column:
    """Every single- or double-quoted item of the text, as a tidy label array."""
    quoted = F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(_QUOTED_ITEM), 0)
    unquoted = F.transform(quoted, lambda q: F.substring(q, 2, F.length(q) - 2))
    return tidy_label_array(unquoted)


def labels_in_text(c: str | Column, vocabulary: list[str], hyphen_forms: bool) -> Column:
    """Vocabulary labels that the lower-cased text contains as substrings.

    With ``hyphen_forms``, labels containing 'free' also match with a hyphen in
    place of the space ('gluten-free').
    """
    low = F.lower(col_of(c))
    hits = []
    for label in vocabulary:
        test = low.contains(label)
        if hyphen_forms and "free" in label:
            test = test | low.contains(label.replace(" ", "-"))
        hits.append(F.when(test, F.lit(label)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull())
