"""Main text of web pages, by boosted trees over the nodes of the page.

A page becomes a list of block elements with their text. Trees judge every element by how much
text and how many links lie below it, by its tag and the words of its ``class``, ``id`` and
``role`` and those of its ancestors, by its depth, and by its place among its siblings. The best
consistent choice is then taken for the page as a whole: an element can only be kept together with
everything it stands in.

The trees learn from pages made up here after the usual conventions of web templates, where it is
known which text is the article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.boosted_trees import BoostedTrees
from meteoflow.session import read_table

_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
# Elements of a page that end a drawing without an end tag.
_AFTER_DRAWING = r"(?:body|blockquote|center|dd|div|dl|dt|h[1-6]|li|menu|ol|p|pre|table|ul)(?=[\s/>])"
_UNSEEN = r"(?:script|style|title|noscript|template|textarea|select|iframe)(?![^\s/>])"
_UNSEEN_TO_THE_END = re.compile(rf"<!--|<{_UNSEEN}", re.I)
# A head has no rule of its own: all its text stands in elements that are unseen by themselves, and
# its end tag may be missing.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|iframe)(?![^\s/>])(?:.*?</\1\s*>|.*\Z)"
    rf"|<svg(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|>(?:[^<]+|<(?!/svg\s*>|{_AFTER_DRAWING}))*(?:</svg\s*>)?)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end when the next of their kind begins.
ONE_AT_A_TIME = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Without names of their own, these stay or go with the element around them.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th tbody thead tfoot pre blockquote".split())


@dataclass
class Page:
    """Block elements in page order, and blocks of text as ``(element, text)``."""

    parent: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: ["body"])
    links: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _without_broken_tags(html: str) -> str:
    """The page with every "<" after its last ">" as plain text, as no tag can end there.

    The search for tags would otherwise read to the end of the page from each of them.
    """
    last = html.rfind(">") + 1
    unseen = _UNSEEN_TO_THE_END.search(html, last)
    end = unseen.start() if unseen else len(html)
    return html[:last] + html[last:end].replace("<", "&lt;") + html[end:] if html.find("<", last, end) >= 0 else html


def parse_page(html: str) -> Page:
    """Read a page as browsers do: unclosed and stray tags are borne, unseen content is left out."""
    html = _without_broken_tags(html)
    page = Page()
    open_: list[tuple[str, int]] = [("body", 0)]
    text: list[str] = []
    in_link = at = 0

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                page.blocks.append((open_[-1][1], block))
            text.clear()

    for m in _MARKUP.finditer(html):
        start = m.start()
        if start > at:
            text.append(html[at:start])
            if in_link:
                page.links[open_[-1][1]] += start - at
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
            if m[2]:
                if any(t == tag for t, _ in open_[1:]):
                    while open_.pop()[0] != tag:
                        pass
                continue
            ends = ONE_AT_A_TIME.get(tag)
            if ends and open_[-1][0] in ends:
                open_.pop()
            if tag in ("html", "body", "hr"):
                continue
            if open_[-1][0] == "p":
                open_.pop()
            page.parent.append(open_[-1][1])
            page.names.append(tag + m[4])
            page.links.append(0)
            open_.append((tag, len(page.parent) - 1))
            in_link = 0
        elif tag == "a":
            in_link = 0 if m[2] else 1
        elif tag in ("br", "img"):
            text.append(" ")
    text.append(html[at:])
    end_block()
    return page


def name_words(names: str) -> set[str]:
    """The tag and the words of its class, id and role, in lower case and singular."""
    tag = re.match(r"[a-zA-Z0-9]+", names)[0]
    return {"<" + tag} | {w.lower().removesuffix("s") for n in _NAMES.findall(names) for w in _WORD.findall(n)}


class PageFeatures:
    """Numbers for each element of some pages; known words are those given."""

    def __init__(self, words: list[str]):
        self.bit = {w: 1 << k for k, w in enumerate(words)}
        self.masks: dict[str, int] = {}

    def _mask(self, names: str) -> int:
        mask = self.masks.get(names)
        if mask is None:
            if len(self.masks) > 50_000:
                self.masks.clear()
            mask = self.masks[names] = sum(self.bit.get(w, 0) for w in name_words(names))
        return mask

    def __call__(self, pages: list[Page]) -> np.ndarray:
        tables = [self._page(p) for p in pages]
        own, above = (self._bits([mask for t in tables for mask in t[k]]) for k in (0, 1))
        return np.c_[np.concatenate([t[2] for t in tables]).astype(np.float32), own, above]

    def _bits(self, masks: list[int]) -> np.ndarray:
        """One column for each known word."""
        size = (len(self.bit) + 7) // 8
        packed = np.frombuffer(b"".join([m.to_bytes(size, "little") for m in masks]), np.uint8).reshape(len(masks), size)
        return np.unpackbits(packed, axis=1, count=len(self.bit), bitorder="little")

    def _page(self, page: Page) -> tuple[list[int], list[int], np.ndarray]:
        n = len(page.parent)
        own, above, depth = [0] * n, [0] * n, [0] * n
        chars, last, children, place = [0] * n, list(range(n)), [0] * n, [0] * n
        for i, text in page.blocks:
            chars[i] += len(text)
        for i in range(1, n):
            p = page.parent[i]
            own[i], above[i], depth[i], place[i] = self._mask(page.names[i]), above[p] | own[p], depth[p] + 1, children[p]
            children[p] += 1
        for i in range(n - 1, 0, -1):
            p = page.parent[i]
            last[p] = max(last[p], last[i])
        parent, end = np.array(page.parent), np.array(last) + 1
        upto, links = np.r_[0, np.cumsum(chars)], np.r_[0, np.cumsum(page.links)]
        below, whole = upto[end] - upto[:-1], max(1, upto[-1])
        up = np.maximum(parent, 0)
        numbers = np.c_[
            np.log1p(below), np.log1p(chars), (links[end] - links[:-1]) / (below + 1), below / (end - np.arange(n)), below / whole, below / (below[up] + 1),
            upto[:-1] / whole, depth, place, np.array(children)[up], np.array(place) / np.maximum(1, np.array(children)[up]), children,
        ]
        return own, above, numbers


def best_choice(parent: list[int], log_odds: list[float]) -> list[bool]:
    """The likeliest set of kept elements in which nothing is kept inside something dropped."""
    keep, drop = list(log_odds), [-s for s in log_odds]
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    chosen = [True] * len(parent)  # the page as a whole is never dropped
    for i in range(1, len(parent)):
        chosen[i] = chosen[parent[i]] and keep[i] > drop[i]
    return chosen


def made_up_page(rng: random.Random, by_class: bool = False) -> str:
    """A page after common templates; words of the article begin with "m", all others with "s".

    With ``by_class``, only the class tells what a block is for: all blocks are ``div`` elements.
    """

    def words(kind: str, low: int, high: int) -> str:
        return " ".join(kind + "x" * rng.randint(1, 8) for _ in range(rng.randint(low, high)))

    def wrap(tags: str, names: str, inner: str) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        if by_class:
            return f'<div class="{name}">{inner}</div>'
        plain = tag in ("nav", "header", "footer", "aside", "form", "main") or tag == "article" and "post" in names
        named = "" if plain and rng.random() < 0.5 else f' {rng.choice(["class", "id"])}="{name}"'
        return f"<{tag}{named}>{inner}</{tag}>"

    def paragraphs(kind: str, most: int, longest: int) -> str:
        return "".join(f"<p>{words(kind, 1, longest)}" + "</p>" * (rng.random() < 0.8) for _ in range(rng.randint(1, most)))

    def menu() -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words("s", 1, 3)}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>"

    side = {
        "menu": lambda: wrap("nav div nav", "nav menu navigation navbar breadcrumbs topnav", menu()),
        "head": lambda: wrap("header div", "header masthead site-header top banner", f"<h1>{words('s', 1, 6)}</h1>" * rng.randint(0, 1) + f"<p>{words('s', 1, 12)}</p>"),
        "ad": lambda: wrap("div div aside", "ad ads advert advertisement sponsor promo banner-ad", rng.choice(["{}", "<p>{}</p>"]).format(words("s", 1, 60))),
        "notice": lambda: wrap("div div section", "cookie-notice notice consent alert gdpr popup disclaimer", f"<p>{words('s', 3, 50)}</p><button>{words('s', 1, 2)}</button>"),
        "aside": lambda: wrap("aside div", "sidebar related widget recommended side-column more-stories", f"<h3>{words('s', 1, 4)}</h3>" + rng.choice([menu(), paragraphs("s", 3, 40)])),
        "form": lambda: wrap("form div", "form newsletter subscribe login search signup", f"<form><label>{words('s', 1, 8)}</label><p>{words('s', 1, 20)}</p><input></form>"),
        "share": lambda: wrap("div ul", "share social tags byline-links toolbar", menu()),
    }
    comments = wrap("section div div", "comments comment-list discussion responses replies", f"<h2>{words('s', 1, 3)}</h2>" + "".join(wrap("div li div li article", "comment reply response", paragraphs("s", 3, 80)) for _ in range(rng.randint(1, 8))))
    footer = wrap("footer div footer", "footer copyright site-footer bottom legal", rng.choice(["{}", "<p>{}</p>"]).format(words("s", 2, 50)))
    article = [f"<h{k}>{words('m', 1, 12)}</h{k}>" for k in (1, 2) if rng.random() < 0.6]
    for _ in range(rng.choice([1, 1, 2, 3, 6])):
        article.append(rng.choice([paragraphs("m", 6, 150)] * 5 + [f"<ul><li>{words('m', 3, 30)}</li><li>{words('m', 3, 30)}</li></ul>", f"<blockquote>{words('m', 5, 60)}</blockquote>", f"<table><tr><td>{words('m', 1, 9)}</td><td>{words('m', 1, 9)}</td></tr></table>", f"<h2>{words('m', 1, 8)}</h2>"]))
        if rng.random() < 0.2:
            article.append(side[rng.choice(["ad", "aside", "share", "form", "notice"])]())
    if rng.random() < 0.25:  # a line or two, shorter than much of what surrounds it
        article = [f"<h1>{words('m', 1, 8)}</h1>" * rng.randint(0, 1), f"<p>{words('m', 1, 12)}</p>"]
    main = wrap("article article main div div section", "content article post entry story text main-content article-body post-body", "".join(article))
    if rng.random() < 0.4:
        main = wrap("div main section", "main wrapper container page content-area row", main + (side[rng.choice(list(side))]() if rng.random() < 0.5 else ""))
    before = [side[k]() for k in ("menu", "head", "ad", "notice", "aside", "form") if rng.random() < 0.4]
    after = [side[k]() for k in ("ad", "aside", "form", "share", "notice") if rng.random() < 0.3]
    rng.shuffle(before)
    return f"<html><body>{''.join(before)}{main}{''.join(after)}{comments * (rng.random() < 0.4)}{footer * (rng.random() < 0.8)}</body></html>"


def judged(page: Page) -> list[bool]:
    """Which elements are judged by themselves: all but nameless parts of another element."""
    return [not (up > 0 and names in PARTS) for names, up in zip(page.names, page.parent, strict=True)]


@dataclass
class MainTextModel:
    features: PageFeatures
    trees: BoostedTrees

    def texts(self, pages: list[Page]) -> Iterator[str]:
        odds = np.clip(self.trees.log_odds(self.features(pages)), -6, 6).tolist() if pages else []
        at = 0
        for page in pages:
            own = [s if alone else 1e-3 for alone, s in zip(judged(page), odds[at : at + len(page.parent)], strict=True)]
            kept = best_choice(page.parent, own)
            at += len(page.parent)
            yield "\n".join([text for i, text in page.blocks if kept[i]])


def fit_main_text(pages: int = 1000, seed: int = 8) -> MainTextModel:
    """Fit the trees on ``pages`` made-up pages; an element counts as kept if article text is in it."""
    rng = random.Random(seed)
    parsed = [parse_page(made_up_page(rng)) for _ in range(pages)]
    features = PageFeatures(sorted({w for p in parsed for names in p.names for w in name_words(names)}))
    wanted = []
    for page in parsed:
        has = [0] * len(page.parent)
        for i, text in page.blocks:
            has[i] |= text[0] == "m"
        for i in range(len(has) - 1, 0, -1):
            has[page.parent[i]] |= has[i]
        wanted += has
    alone = np.array([a for p in parsed for a in judged(p)])
    return MainTextModel(features, BoostedTrees(features(parsed)[alone], np.array(wanted, float)[alone]))


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """Rows ``(page_id, url, text, n_chars)`` with the article of each page, one block to a line.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored and repeated rows
    are kept. Null or empty pages, and pages without an article, give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                texts = list(model.texts([parse_page(html) for html in part.column(2).to_pylist()]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", F.coalesce("html", F.lit(""))).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), fit_main_text())
