"""A small element tree over the standard library's ``html.parser``.

Spark has no HTML functions, and flat regular expressions cannot follow
nesting (an element's descendant text, its last child, a heading's parent).
Page extractors therefore parse each page once, inside an Arrow-batched
``mapInPandas`` stage, and read a few elements from this tree. Flat things
(anchors, ids, scripts) stay in JVM regular expressions instead.

The builder tolerates broken markup: unknown end tags are ignored, unclosed
elements end with the document, and a page that cannot be parsed becomes an
empty document, so extractors return NULLs rather than fail the job.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Callable, Iterable, Iterator

import pandas as pd

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# Tags whose open instance is closed by a new one of the same kind.
SELF_CLOSING_SIBLINGS = frozenset("li p option tr td th dt dd".split())


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def text(self) -> str:
        """Joined text of all descendants, entities decoded, outer white space trimmed."""
        return self.raw_text().strip()

    def raw_text(self) -> str:
        parts: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for node in stack[-1]:
                if isinstance(node, str):
                    parts.append(node)
                else:
                    stack.append(iter(node.children))
                    break
            else:
                stack.pop()
        return "".join(parts)

    def element_children(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def next_element_sibling(self) -> "Element | None":
        if self.parent is None:
            return None
        seen = False
        for c in self.parent.children:
            if c is self:
                seen = True
            elif seen and isinstance(c, Element):
                return c
        return None

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order."""
        stack = list(reversed(self.element_children()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.element_children()))

    def find_all(self, tag: str | None = None, cls: str | None = None,
                 where: Callable[["Element"], bool] | None = None) -> list["Element"]:
        return [e for e in self.iter()
                if (tag is None or e.tag == tag)
                and (cls is None or e.has_class(cls))
                and (where is None or where(e))]

    def find(self, tag: str | None = None, cls: str | None = None,
             where: Callable[["Element"], bool] | None = None) -> "Element | None":
        for e in self.iter():
            if (tag is None or e.tag == tag) and (cls is None or e.has_class(cls)) \
                    and (where is None or where(e)):
                return e
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        current = self.open[-1]
        if tag in SELF_CLOSING_SIBLINGS and current.tag == tag and len(self.open) > 1:
            self.open.pop()
            current = self.open[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, current)
        current.children.append(el)
        if tag not in VOID_TAGS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        current = self.open[-1]
        current.children.append(
            Element(tag, {k: (v if v is not None else "") for k, v in attrs}, current))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str | None) -> Element:
    """The document tree of a page; an empty document when it cannot be read."""
    builder = _TreeBuilder()
    if html is None:
        return builder.root
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return Element("#document", {}, None)
    return builder.root


def map_pages(batches: Iterable[pd.DataFrame], extract: Callable[[Element, dict], list[dict]],
              columns: list[str], passthrough: tuple[str, ...] = ("page_id",),
              row_on_error: bool = False) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: parse each page once and emit the extractor's rows.

    ``extract(root, row)`` returns zero or more dicts; ``passthrough`` columns
    of the input row are copied onto each. A page whose extraction raises
    yields one all-NULL row with ``row_on_error``, else none; it never fails
    the task.
    """
    for pdf in batches:
        out: list[dict] = []
        for row in pdf.to_dict("records"):
            root = parse_html(row.get("html"))
            try:
                found = extract(root, row)
            except Exception:
                found = [{}] if row_on_error else []
            for item in found:
                for key in passthrough:
                    item.setdefault(key, row[key])
                out.append(item)
        yield pd.DataFrame(out, columns=columns)
