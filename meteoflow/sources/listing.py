"""Download cards of stored archive-listing pages."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from meteoflow.functions.time import parse_french_date
from meteoflow.session import ship_with_tasks

ship_with_tasks(__name__)

CARD_CLASSES = frozenset({"border", "border-gray-default", "overflow-auto"})
LINK_CLASS = "matomo_download"

_CARD_SCHEMA = "page_id bigint, card_pos int, title string, updated_text string, link string, card_text string"


class _CardParser(HTMLParser):
    """Collects, per card ``div``, its trimmed text lines and the targets of its download links.

    Cards come in the order in which they open; a card inside another counts for both.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.cards: list[tuple[list[str], list[str | None]]] = []
        self._depth = 0  # open divs
        self._open: list[tuple[int, int]] = []  # open cards: depth of the div, place in ``cards``

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = set((a.get("class") or "").split())
        if tag == "div":
            self._depth += 1
            if CARD_CLASSES <= classes:
                self._open.append((self._depth, len(self.cards)))
                self.cards.append(([], []))
        elif tag == "a" and LINK_CLASS in classes:
            for _, k in self._open:
                self.cards[k][1].append(a.get("href"))

    def handle_endtag(self, tag):
        if tag == "div" and self._depth:
            if self._open and self._open[-1][0] == self._depth:
                self._open.pop()
            self._depth -= 1

    def handle_data(self, data):
        text = data.strip()
        if text:
            for _, k in self._open:
                self.cards[k][0].append(text)


def parse_cards(html: str | None) -> list[tuple[list[str], str | None]]:
    """Cards of one page in document order: (text lines, target of the first download link or None)."""
    if not html:
        return []
    p = _CardParser()
    p.feed(html)
    p.close()
    return [(lines, links[0] if links else None) for lines, links in p.cards]


def _cards_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, (lines, link) in enumerate(parse_cards(html)):
                out.append((page_id, pos, lines[0] if lines else None, lines[1] if len(lines) > 1 else None, link, "\n".join(lines)))
        yield pd.DataFrame(out, columns=["page_id", "card_pos", "title", "updated_text", "link", "card_text"])


def extract_resource_cards(pages: DataFrame) -> DataFrame:
    """One row per download card: ``page_id, card_pos, title, updated_text, updated_on, link``
    plus ``card_text`` (all lines, newline-joined) for text filters.

    A card is a ``div`` whose classes include border, border-gray-default and overflow-auto
    (any order, others allowed). Pages are parsed where they lie with the standard-library
    HTML parser in Arrow batches; the French date is then read by JVM expressions.
    """
    cards = pages.select("page_id", "html").mapInPandas(_cards_of_pages, _CARD_SCHEMA)
    return cards.select(
        "page_id", "card_pos", "title", "updated_text", parse_french_date("updated_text").alias("updated_on"), "link", "card_text"
    )
