"""The main text of web pages, by tag-path ratios.

Text that belongs together sits on the same path of tags. For each root-to-leaf
path the text and its punctuation are summed and divided by the number of nodes
on it: running text scores high, menus and captions low. The scores are
smoothed in page order, fused and compared with a threshold; the nodes on paths
above it show where the article is.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfill.sources.tables import table_path

#: Elements that hold no other elements.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCK = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section
    select summary table tbody td tfoot th thead title tr ul""".split())
#: Elements that are never part of the main text.
NOISE = set("""aside button dialog embed footer head iframe input menu nav noscript object script search select style
    svg template textarea title""".split())
#: Words in class, id or role that mark such parts in other elements.
NOISE_NAMES = set("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification outbrain pagination popup promo promotion recommended related replies reply respond
    search share sharing sidebar signup skyscraper social sponsor sponsored subscribe subscription taboola toolbar widget
    """.split())
#: Words that mark the main text, whatever else the names say. Comments are never part of it.
CONTENT_NAMES = set("article content entry main post story".split())
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
#: An open element of the first kind ends where one of the second begins.
_ENDS = {"li": {"li"}, "p": BLOCK, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
         "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
_LIMITS = {"ul", "ol", "table", "dl", "select"}
_PUNCTUATION = re.compile(r"[.,;:!?。、，؟…]")
THRESHOLD = 0.5  # of the mean path score


class _Page(HTMLParser):
    """Reads a page into nodes (parent, path, noise, mark) and blocks of text.

    Noise is left out at once. A mark (by name, or a form) only says that an
    element may be noise; see :meth:`drop_marked`.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.path, self.noise, self.tag = [-1], [0], [False], [""]
        self.marks: dict[int, bool] = {}                             # marked nodes, and whether as comments
        self.paths: dict[tuple[int, str], int] = {}
        self.open = [0]
        self.count: Counter[str] = Counter()                         # of open elements, by tag
        self.parts: list[tuple[int, list[tuple[int, str]]]] = []     # of each block, with the nodes they are in
        self.text: list[tuple[int, str]] = []

    def _flush(self) -> None:
        if self.text:
            node = next((n for n in reversed(self.open) if self.tag[n] in BLOCK), 0)
            self.parts.append((node, self.text))
        self.text = []

    def blocks(self) -> list[tuple[int, str]]:
        """The text of each block that is not noise, with its node."""
        joined = ((n, " ".join("".join([t for at, t in parts if not self.noise[at]]).split())) for n, parts in self.parts)
        return [(n, text) for n, text in joined if text]

    def menus(self, region: int, running: list[int]) -> set[int]:
        """Parts of ``region`` before or after its ``running`` text that hold
        nothing but links, and several of them."""
        top, linked = list(range(len(self.parent))), [tag == "a" for tag in self.tag]
        for node in range(region + 1, len(top)):
            if self.parent[node] != region:
                top[node] = top[self.parent[node]]
            linked[node] |= linked[self.parent[node]]
        links = Counter(top[n] for n, tag in enumerate(self.tag) if tag == "a" and not self.noise[n])
        other = {top[at] for _, parts in self.parts for at, text in parts
                 if not linked[at] and not self.noise[at] and any(c.isalnum() for c in text)}
        text = [top[n] for n in running if top[n] in other]
        found = {n for n, count in links.items() if text and count > 1 and n not in other and not text[0] < n < text[-1]}
        return {n for n in range(region + 1, len(top)) if top[n] in found}

    def drop_marked(self) -> None:
        """Turn marked elements into noise, but not those around the article.

        These hold the only ``article`` or ``main`` element with running text, or
        most of the running text of the page. Long comments or a long advert may be
        most of it too, so elements marked as comments or without inner elements
        must also hold a main heading, or all text there is.
        """
        if not self.marks:
            return
        blocks = self.blocks()
        if not blocks:
            return
        held, text = _held(self, blocks, _running(self, blocks)), _held(self, blocks, np.ones(len(blocks), dtype=bool))
        named, headed = [], set()
        for node, tag in enumerate(self.tag):
            if tag in ("article", "main", "h1") and not self.noise[node] and not self.marks.get(node):
                above = self._above(node)
                headed.update(above)
                if tag != "h1" and held[node] and not any(n in named or self.marks.get(n) for n in above):
                    named.append(node)
        around = set(self._above(named[0])) if len(named) == 1 else set()
        parents = set(self.parent)
        for node, comments in self.marks.items():
            most = 2 * held[node] > held[0] and (
                not comments and node in parents or node in headed or text[node] == text[0])
            self.noise[node] |= not (most or node in around)
        for node in range(1, len(self.parent)):
            self.noise[node] |= self.noise[self.parent[node]]

    def _above(self, node: int) -> list[int]:
        above = []
        while (node := self.parent[node]) > 0:
            above.append(node)
        return above

    def _is_marked(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag == "form":
            return True
        inside = self.count["article"] + self.count["main"] > 0
        if tag == "header":
            return not inside
        if tag in ("html", "body", "article", "main"):
            return bool(COMMENT_NAMES & self._names(attributes)) and tag == "article"
        names = self._names(attributes)
        if tag == "p":                                               # "related-work" may well be a paragraph's topic
            names &= set((attributes.get("class") or "").lower().split())
        return bool(names & COMMENT_NAMES or names & NOISE_NAMES and not names & CONTENT_NAMES
                    or "header" in names and not inside and not names & CONTENT_NAMES)

    @staticmethod
    def _names(attributes: dict[str, str | None]) -> set[str]:
        return set(re.findall("[a-z]+", " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append((self.open[-1], " "))
        if tag in BLOCK:
            self._flush()
            if any(self.count[t] and tag in ends for t, ends in _ENDS.items()):
                for at in range(len(self.open) - 1, 0, -1):
                    if tag in _ENDS.get(self.tag[self.open[at]], ()):
                        self._leave(at)
                        break
                    if self.tag[self.open[at]] in _LIMITS:
                        break
        if tag in VOID:
            return
        attributes, parent = dict(attrs), self.open[-1]
        step = f"{tag} {attributes.get('class') or ''}"
        self.parent.append(parent)
        self.path.append(self.paths.setdefault((self.path[parent], step), len(self.paths) + 1))
        self.noise.append(self.noise[parent] or tag in NOISE or "hidden" in attributes)
        if not self.noise[-1] and self._is_marked(tag, attributes):
            self.marks[len(self.parent) - 1] = bool(COMMENT_NAMES & self._names(attributes))
        self.tag.append(tag)
        self.open.append(len(self.parent) - 1)
        self.count[tag] += 1

    def _leave(self, at: int) -> None:
        self.count.subtract(self.tag[n] for n in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._flush()
        if self.count[tag]:
            self._leave(next(at for at in range(len(self.open) - 1, 0, -1) if self.tag[self.open[at]] == tag))

    def handle_data(self, data: str) -> None:
        if not self.noise[self.open[-1]]:
            self.text.append((self.open[-1], data))


def _content_paths(paths: np.ndarray, lengths: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each block whether its path scores as running text."""
    _, first, of = np.unique(paths, return_index=True, return_inverse=True)
    nodes = np.bincount(of)
    ratios = np.stack([np.bincount(of, lengths) / nodes, np.bincount(of, marks) / nodes])
    order = np.argsort(first)                                       # paths as they come in the page
    padded = np.pad(ratios[:, order], ((0, 0), (1, 1)), mode="edge")
    smooth = np.empty_like(ratios)
    smooth[:, order] = 0.25 * padded[:, :-2] + 0.5 * padded[:, 1:-1] + 0.25 * padded[:, 2:]
    score = np.sqrt(ratios[0] * smooth[0]) * (1 + np.sqrt(ratios[1] * smooth[1]))
    return (score >= THRESHOLD * score.mean())[of]


def _running(page: _Page, blocks: list[tuple[int, str]]) -> np.ndarray:
    """For each block whether it is running text."""
    paths = np.array([page.path[n] for n, _ in blocks])
    marks = np.array([len(_PUNCTUATION.findall(t)) for _, t in blocks])
    return _content_paths(paths, np.array([len(t) for _, t in blocks]), marks)


def _held(page: _Page, blocks: list[tuple[int, str]], chosen: np.ndarray) -> np.ndarray:
    """How much text of the chosen blocks each node holds."""
    held = [0] * len(page.parent)
    for (node, text), taken in zip(blocks, chosen.tolist(), strict=True):
        held[node] += len(text) * taken
    for node in range(len(held) - 1, 0, -1):                         # children come after their parents
        held[page.parent[node]] += held[node]
    return np.array(held)


def main_text(html: str | None) -> str:
    """The article in a page: its blocks in page order, one to a line.

    The blocks on running-text paths point out the article: the outermost
    ``article`` or ``main`` element that holds most of their text, or else the
    innermost element that holds it all. If no main heading is in it, the last one
    before it belongs to it. Everything in it but marked noise is kept,
    however short; without such an element also but for menus around the text. Null and blank pages give an empty text.
    """
    page = _Page()
    page.feed(html or "")
    if page.rawdata.startswith("<!--") or re.fullmatch(r"<[/!A-Za-z][^<>]*", page.rawdata):
        page.rawdata = ""                                            # cut off within a comment or a tag
    page.close()
    page._flush()
    page.drop_marked()
    blocks = page.blocks()
    if not blocks:
        return ""
    running = _running(page, blocks)
    held = _held(page, blocks, running)
    named = [n for n, tag in enumerate(page.tag) if tag in ("article", "main") and not page.noise[n]
             and 2 * held[n] > held[0]]
    region = named[0] if named else int(np.flatnonzero(held == held[0])[-1])
    if not named and page.tag[region] in ("p", "h1", "h2", "h3", "li", "pre", "blockquote"):
        region = page.parent[region]
    inside = np.zeros(len(held), dtype=bool)
    inside[region] = True
    for node in range(region + 1, len(held)):
        inside[node] = inside[page.parent[node]]
    menus = set() if named else page.menus(region, [n for (n, _), runs in zip(blocks, running, strict=True) if runs])
    heading = {page.tag[n]: n for n, _ in blocks if n < region and not inside[n]}.get("h1") \
        if not any(page.tag[n] == "h1" and inside[n] for n, _ in blocks) else None
    return "\n".join(text for node, text in blocks if inside[node] and node not in menus or node == heading)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page."""
    @F.pandas_udf("string")
    def extracted(documents: pd.Series) -> pd.Series:
        return pd.Series([main_text(d) for d in documents], dtype=object)

    return pages.withColumn(name, extracted(pages[html]))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
