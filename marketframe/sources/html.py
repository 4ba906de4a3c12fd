"""One pass over each fetched web page, run on executors with ``mapInPandas``.

The standard library's ``html.parser`` builds a small element tree per page
(lenient about unclosed tags, entities decoded); a few lookups then pull
out the blocks the extraction jobs need as plain arrays and maps. All
selection rules (which question, which cells, counts, cleaning) are Spark
expressions applied to this output, in :mod:`marketframe.operators.pages`.

Each page is parsed exactly once per job, whatever number of fields the
job extracts from it.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self) -> Iterator["Node"]:
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def text(self) -> str:
        """Concatenated text of all descendants, tags removed."""
        return _text(self)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


def _text(node: Node) -> str:
    out: list[str] = []
    stack = node.children[::-1]
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            out.append(child)
        else:
            stack.extend(child.children[::-1])
    return "".join(out)


# Elements whose end tag may be left out: the start tags that end them, and the elements this doesn't reach beyond.
_CELLS = ({"td", "th", "tr", "tbody", "tfoot"}, {"table"})
_CLOSED_BY = {
    "td": _CELLS,
    "th": _CELLS,
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "option": ({"option", "optgroup"}, {"select"}),
    "p": (set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()), {"td", "th", "button", "table"}),
}
_SCOPES = {tag: {name for name, (enders, _) in _CLOSED_BY.items() if tag in enders} for tag in set().union(*(e for e, _ in _CLOSED_BY.values()))}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def close_omitted(self, tag):
        """End the open elements that ``tag`` ends by itself, innermost container first."""
        ended = _SCOPES.get(tag, ())
        node = self.current
        while ended and node is not self.root:
            if node.tag in ended:
                self.current = node.parent
            elif any(node.tag in _CLOSED_BY[name][1] for name in ended):
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self.close_omitted(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(markup: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(markup)
    builder.close()
    return builder.root


def _first(root: Node, pred):
    for node in root.iter():
        if pred(node):
            return node
    return None


# ---------------------------------------------------------------------------
# Profile pages
# ---------------------------------------------------------------------------

PROFILE_SCHEMA = (
    "price_updated string, quote array<string>, fundamentals array<string>, "
    "questions array<struct<id: string, text: string>>, answers map<string, array<string>>, "
    "cells array<string>, parse_error string"
)

QUOTE_CLASS = "col-lg-12 col-xl-9 price-data-section"
FUNDAMENTALS_CLASS = "row price-data-section"


def profile_blocks(markup: str) -> dict:
    """Blocks of a company profile page, each NULL when the page lacks it."""
    root = parse(markup)
    updated = _first(root, lambda n: n.tag == "div" and "price-updated" in n.classes())
    quote = _first(root, lambda n: n.tag == "div" and n.attrs.get("class") == QUOTE_CLASS)
    fundamentals = _first(root, lambda n: n.tag == "div" and n.attrs.get("class") == FUNDAMENTALS_CLASS)
    table = _first(root, lambda n: n.tag == "table")
    questions, answers = [], {}
    for node in root.iter():
        if node.attrs.get("itemprop") == "name text":
            questions.append({"id": node.attrs.get("id"), "text": _text(node)})
        ident = node.attrs.get("id") or ""
        if ident.startswith("answer") and ident not in answers:
            answers[ident] = [_text(c) for c in node.children if isinstance(c, Node) and c.tag == "a"]
    return {
        "price_updated": None if updated is None else _text(updated),
        "quote": None if quote is None else [_text(s) for s in quote.iter() if s.tag == "strong"],
        "fundamentals": None if fundamentals is None else [_text(s) for s in fundamentals.iter() if s.tag == "strong"],
        "questions": questions,
        "answers": answers,
        "cells": None if table is None else [_text(td) for td in table.iter() if td.tag == "td"],
    }


# ---------------------------------------------------------------------------
# Listing pages
# ---------------------------------------------------------------------------

LISTING_SCHEMA = (
    "pager array<string>, rows array<struct<ticker: string, company_name: string>>, "
    "parse_error string"
)


def listing_blocks(markup: str) -> dict:
    """Pager link texts and the (first link, second link) texts of each data row."""
    root = parse(markup)
    pager = _first(root, lambda n: n.tag == "div" and "page_links" in n.classes())
    table = _first(root, lambda n: n.tag == "table" and n.attrs.get("id") == "R1")
    rows = None
    if table is not None:
        rows = []
        trs = [n for n in table.iter() if n.tag == "tr"]
        for tr in trs[1:]:
            links = [_text(a).strip() for a in tr.iter() if a.tag == "a"]
            rows.append({
                "ticker": links[0] if links else None,
                "company_name": links[1] if len(links) > 1 else None,
            })
    return {
        "pager": None if pager is None else [_text(a) for a in pager.iter() if a.tag == "a"],
        "rows": rows,
    }


# ---------------------------------------------------------------------------
# Spark wrappers
# ---------------------------------------------------------------------------

def _blocks_frame(pages: DataFrame, extract, block_schema: str, keys, carry) -> DataFrame:
    """Parse each page's ``html`` once; ``carry`` columns pass through unchanged.

    A narrow map (no shuffle, no join back): every output row is its input
    page's carried columns plus the extracted blocks.
    """
    carry = list(carry)
    carried_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name in carry)
    schema = f"{carried_schema}, {block_schema}" if carry else block_schema
    names = carry + list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec_in, markup in zip(pdf[carry].to_dict("records"), pdf["html"]):
                rec = dict.fromkeys(keys)
                rec.update(rec_in)
                if isinstance(markup, str) and markup.strip():
                    try:
                        rec.update(extract(markup))
                    except Exception as err:  # a page the parser cannot read is data, not a job failure
                        rec["parse_error"] = f"{type(err).__name__}: {err}"[:500]
                out.append(rec)
            yield pd.DataFrame(out, columns=names)

    return pages.select(*carry, "html").mapInPandas(run, schema=schema)


def parse_profiles(pages: DataFrame, carry=("page_id", "ticker", "fetched_at", "page_kind", "http_status")) -> DataFrame:
    """The carried page columns plus the profile blocks of each page."""
    keys = ["price_updated", "quote", "fundamentals", "questions", "answers", "cells", "parse_error"]
    return _blocks_frame(pages, profile_blocks, PROFILE_SCHEMA, keys, carry)


def parse_listings(pages: DataFrame, carry=("page_id", "url", "letter", "page_no", "fetched_at")) -> DataFrame:
    keys = ["pager", "rows", "parse_error"]
    return _blocks_frame(pages, listing_blocks, LISTING_SCHEMA, keys, carry)
