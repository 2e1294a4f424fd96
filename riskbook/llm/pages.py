"""Main text of web pages, chosen by boosted trees over the page's elements.

A page is read into a tree of block elements.  Boosted trees give each block a
chance to be main text, from its tag, attributes, depth, the density of text and
links below it, and its siblings.  The choice is then made for the whole tree at
once: main text lies in main blocks below the page's frame, and below a block
that is left out of the main text everything is left out.

The trees learn from pages laid out here at random, of which each block's role
is known; their number is a parameter and doesn't depend on the corpus.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import boosting
from riskbook.llm.words import slices
from riskbook.sources.tables import read_table

TRAINING_PAGES = 800

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("head title script style noscript template svg select textarea button iframe object canvas video audio".split())
# Anything else ends an open head, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body html".split())

TAG_KINDS = {
    "frame": "html body div section table tbody tr td th center", "main": "article main", "text": "p blockquote pre figure figcaption caption dd", "heading": "h1 h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt", "form": "form fieldset legend", "side": "nav aside footer header menu address dialog",
}
ATTRIBUTE_KINDS = {
    "main": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pagination tabs toc",
    "frame": "banner bottom copyright footer header legal logo masthead top",
    "advert": "ad ads advert advertisement adsense promo promoted promotion sponsor sponsored",
    "side": "aside more popular recommended related rail sidebar trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr message modal notice popup warning",
    "people": "comment comments discussion disqus replies reply responses share sharing social",
    "form": "form login newsletter search signin signup subscribe subscription",
}
_TAG_KIND = {tag: k + 1 for k, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()}
_ATTRIBUTE_KIND = {word: k for k, words in enumerate(ATTRIBUTE_KINDS.values()) for word in words.split()}
_ATTRIBUTE_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Page(HTMLParser):
    """The blocks of a page (parents come before children) and its runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.attributes, self.role = [-1], ["html"], [()], [None]
        self.link_chars = [0]
        self.runs: list[tuple[int, list[str]]] = []
        # Open elements but inline ones, each with its block and the links open before it.
        self.open: list[tuple[str, int, int]] = [("html", 0, 0)]
        # How many of each tag are open, in all and since each open scope: no search for
        # an element that isn't there, so a page is read in time proportional to its length.
        self.n_open, self.in_scope = Counter(), [Counter()]
        self.dropped = 0
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head(tag == "body")
        if self.dropped or tag in DROPPED:
            if tag in DROPPED:
                self.dropped += 1
                self._begin(tag, self.open[-1][1])
                self.runs.append((-1, []))
            return
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            self.links += tag == "a"
            return
        self._end_implied(tag)
        self.runs.append((-1, []))
        if tag in VOID or tag == "html":
            return
        attributes = dict(attrs)
        words = " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))
        self.parent.append(self.open[-1][1])
        self.tag.append(tag)
        self.attributes.append(tuple({_ATTRIBUTE_KIND[w] for w in map(str.lower, _ATTRIBUTE_WORDS.findall(words)) if w in _ATTRIBUTE_KIND}) if words.strip() else ())
        self.role.append(attributes.get("data-role"))
        self.link_chars.append(0)
        self._begin(tag, len(self.tag) - 1)

    def _begin(self, tag: str, block: int) -> None:
        self.open.append((tag, block, self.links))
        self.n_open[tag] += 1
        self.in_scope[-1][tag] += 1
        if tag in SCOPES:
            self.in_scope.append(Counter())

    def _end_head(self, with_content: bool = False) -> None:
        """Ends the head if it is the innermost open element, or around others too."""
        if self.open[-1][0] == "head" or with_content and self.n_open["head"]:
            self._end("head")

    def _end_implied(self, tag: str) -> None:
        """Ends what a new block can't stand in: a paragraph, and elements such as an
        earlier list item of the same list."""
        if self.open[-1][0] == "p":
            self._end("p")
        ended = ENDS.get(tag, ())
        while any(self.in_scope[-1][name] for name in ended):
            self._end(*ended)

    def _end(self, *tags: str) -> None:
        """Ends the innermost open element of these tags and all within it."""
        while True:
            tag, _, links = self.open.pop()
            if tag in SCOPES:
                self.in_scope.pop()
            self.n_open[tag] -= 1
            self.in_scope[-1][tag] -= 1
            self.dropped -= tag in DROPPED
            self.links = min(self.links, links)
            if tag in tags:
                break
        self.runs.append((-1, []))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        elif self.n_open[tag] and (not self.dropped or tag in DROPPED):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self.dropped and not data.isspace():
            self._end_head()
        if self.dropped:
            return
        block = self.open[-1][1]
        if not self.runs or self.runs[-1][0] != block:
            self.runs.append((block, []))
        self.runs[-1][1].append(data)
        if self.links:
            self.link_chars[block] += len(data)

    def texts(self) -> list[tuple[int, str]]:
        """The block and the text of each run, white space as one space."""
        return [(block, text) for block, parts in self.runs if block >= 0 and (text := " ".join("".join(parts).split()))]


def features(page: Page, texts: list[tuple[int, str]]) -> np.ndarray:
    """One row per block."""
    n = len(page.tag)
    parent = np.array(page.parent)
    own, marks = np.zeros(n), np.zeros(n)
    for block, text in texts:
        own[block] += len(text)
        marks[block] += text.count(".") + text.count(",") + text.count("?") + text.count("!")
    links, below, depth = np.array(page.link_chars, float), np.ones(n), np.zeros(n)
    chars, stops = own.copy(), marks.copy()
    flags = np.zeros((n, len(ATTRIBUTE_KINDS)))
    kind = np.array([_TAG_KIND.get(tag, 0) for tag in page.tag], float)
    for k, found in enumerate(page.attributes):
        for f in found:
            flags[k, f] = 1
    inherited, side = flags.copy(), kind == len(TAG_KINDS)
    for k in range(1, n):
        p = parent[k]
        depth[k] = depth[p] + 1
        side[k] |= side[p]
        if inherited[p].any():
            np.maximum(inherited[k], inherited[p], out=inherited[k])
    for k in range(n - 1, 0, -1):
        p = parent[k]
        chars[p] += chars[k]
        links[p] += links[k]
        stops[p] += stops[k]
        below[p] += below[k]
    siblings = np.bincount(parent[1:], minlength=n)[parent] if n > 1 else np.ones(n)
    among = np.bincount(parent[1:], chars[1:], n)[parent] if n > 1 else chars
    total = max(chars[0], 1.0)
    columns = [kind, depth, np.log1p(own), np.log1p(chars), chars / total, chars / below, links / (chars + 1), 100 * stops / (chars + 1),
               np.log1p(below), siblings, chars / (among + 1), np.log1p(chars[parent]), side, kind[parent]]
    return np.column_stack([*columns, flags, inherited])


def choose(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """Which blocks are main text, by the likeliest choice without contradictions.

    Each block is frame, main or left out.  Frame holds frame or main blocks,
    main blocks hold main or left-out blocks, left-out blocks only left-out ones.
    """
    yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    frame, main, out = no.tolist(), yes.tolist(), no.tolist()
    for k in range(len(parent) - 1, 0, -1):
        p = parent[k]
        frame[p] += max(frame[k], main[k])
        main[p] += max(main[k], out[k])
        out[p] += out[k]
    state = [main[0] > frame[0] and 1]
    for k in range(1, len(parent)):
        above = state[parent[k]]
        state.append(2 if above == 2 else (1 if main[k] >= out[k] else 2) if above == 1 else int(main[k] > frame[k]))
    return np.array(state) == 1


def training_page(seed: int) -> str:
    """A page laid out at random with invented words; data-role marks its blocks:
    main, or other."""
    r = random.Random(seed)
    syllables = "an be con der el fi gra ho in jo ka le mo na or pre qui ra so ti un ver wa xe yo zu".split()

    def words(low: int, high: int) -> str:
        out = ["".join(r.choices(syllables, k=r.randint(1, 3))) + ("," if r.random() < 0.08 else "") for _ in range(r.randint(low, high))]
        return " ".join(out).rstrip(",").capitalize() + "."

    def links(n: int) -> str:
        items = "".join(f'<li data-role="other"><a href="/">{words(1, 3)[:-1]}</a></li>' for _ in range(n))
        return f'<ul data-role="other">{items}</ul>'

    def prose(n: int, role: str, most: int = 60) -> str:
        return "".join(f'<p data-role="{role}">{words(1 if r.random() < 0.1 else 5, most)}' + "</p>" * (r.random() < 0.9) for _ in range(n))

    def table() -> str:
        columns, cell = r.randint(2, 5), r.choice([(1, 2), (1, 4), (3, 12)])
        head = "".join(f'<th data-role="main">{words(1, 2)[:-1]}</th>' for _ in range(columns)) * (r.random() < 0.7)
        rows = [head] * bool(head) + ["".join(f'<td data-role="main">{r.choice([str(r.randint(1, 9999)), words(*cell)[:-1]])}</td>' for _ in range(columns)) for _ in range(r.randint(1, 8))]
        caption = f'<caption data-role="main">{words(2, 8)}</caption>' * (r.random() < 0.3)
        inside = "".join(f'<tr data-role="main">{row}</tr>' for row in rows)
        return f'<table data-role="main">{caption}' + (f'<tbody data-role="main">{inside}</tbody>' if r.random() < 0.5 else inside) + "</table>"

    def definitions() -> str:
        return '<dl data-role="main">' + "".join(f'<dt data-role="main">{words(1, 3)[:-1]}</dt><dd data-role="main">{words(2, 25)}</dd>' for _ in range(r.randint(1, 6))) + "</dl>"

    def figure() -> str:
        return f'<figure data-role="main"><img src="/x"><figcaption data-role="main">{words(2, 20)}</figcaption></figure>'

    def code() -> str:
        return f'<pre data-role="main">{" ".join(words(1, 4) for _ in range(r.randint(1, 5)))}</pre>'

    def other(kind: str, tags: str, inside: str) -> str:
        tag = r.choice(tags.split())
        word = r.choice(ATTRIBUTE_KINDS[kind].split())
        attribute = f' {r.choice(["class", "id"])}="{r.choice(["", "site-", "block "])}{word}"' if tag in ("div", "section", "ul") or r.random() < 0.4 else ""
        return f'<{tag}{attribute} data-role="other">{inside}</{tag}>'

    def advert() -> str:
        return other("advert", "div aside", r.choice([words(3, 25), prose(1, "other", 25)]))

    before = [other("menu", "nav div", links(r.randint(3, 9))), other("frame", "header div", f'<h2 data-role="other">{words(1, 4)}</h2>'),
              other("notice", "div section", r.choice([words(5, 30), prose(2, "other", 30)])), advert(), other("menu", "div", f'<a href="/">{words(1, 2)}</a> / {words(1, 2)}')]
    after = [other("side", "aside div", links(r.randint(3, 8)) if r.random() < 0.5 else prose(r.randint(1, 4), "other", 40)),
             other("people", "div section", "".join(f'<div class="comment" data-role="other">{prose(r.randint(1, 2), "other", 50)}</div>' for _ in range(r.randint(1, 6)))),
             other("form", "div form", words(3, 15)), advert(), other("people", "div", links(4))]
    footer = other("frame", "footer div", r.choice([words(3, 20), f"&copy; {words(3, 12)}" + links(3)]))
    body = [f'<h1 data-role="main">{words(3, 12)}</h1>'] * (r.random() < 0.85)
    for _ in range(r.choice([1, 1, 2, 3, 5, 9])):
        part = r.random()
        if part < 0.62:
            body.append(prose(r.randint(1, 4), "main", r.choice([15, 60, 150])))
        elif part < 0.7:
            body.append(f'<h2 data-role="main">{words(2, 8)}</h2>')
        elif part < 0.77:
            low, high = r.choice([(4, 25), (1, 4)])
            body.append('<ul data-role="main">' + "".join(f'<li data-role="main">{words(low, high)}</li>' for _ in range(r.randint(2, 6))) + "</ul>")
        elif part < 0.88:
            body.append(r.choice([table, table, definitions, figure, code])())
        elif part < 0.93:
            body.append(f'<blockquote data-role="main">{words(8, 40)}</blockquote>')
        else:
            body.append(r.choice([advert(), other("people", "div", links(3)), other("side", "aside div", links(3))]))
    tag, attribute = r.choice([("article", ""), ("article", ""), ("main", ""), ("div", f' class="{r.choice(ATTRIBUTE_KINDS["main"].split())}"'), ("div", f' id="{r.choice(["content", "main-text", "post-body"])}"'), ("td", "")])
    main = f'<{tag}{attribute} data-role="main">{"".join(body)}</{tag}>'
    if r.random() < 0.05:  # a bare page
        return f'<html><body data-role="main">{"".join(body)}</body></html>'
    parts = [*r.sample(before, r.randint(0, 4)), main, *r.sample(after, r.randint(0, 4)), footer * (r.random() < 0.9)]
    whole = "".join(parts)
    for _ in range(r.randint(0, 2)):
        whole = f'<div class="{r.choice(["wrapper", "page", "container", "row"])}" data-role="other">{whole}</div>'
    if r.random() < 0.1:  # some servers put the whole page in a form
        whole = f'<form action="/" data-role="other">{whole}</form>'
    return f"<html><head><title>{words(2, 6)}</title></head><body data-role=\"other\">{whole}</body></html>"


def fit_blocks(pages: int = TRAINING_PAGES) -> boosting.BoostedTrees:
    """Trees that tell main blocks from others, from `pages` laid-out pages."""
    rows, labels = [], []
    for seed in range(pages):
        page = Page(training_page(seed))
        rows.append(features(page, page.texts()))
        labels += [role == "main" for role in page.role]
    return boosting.fit(np.concatenate(rows), np.array(labels, float))


def main_texts(htmls: list[str | None], model: boosting.BoostedTrees) -> list[str]:
    """The main text of each page, one line per block; empty where there is none."""
    pages = [Page(html or "") for html in htmls]
    texts = [page.texts() for page in pages]
    rows = [features(page, text) for page, text in zip(pages, texts)]
    odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    return ["\n".join(text for block, text in found if main[block]) for page, found, main in
            ((page, found, choose(page.parent, score)) for page, found, score in zip(pages, texts, odds))]


def extract_main_text(pages: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """page_id, url, text, n_chars per row of `pages`; a null page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = main_texts(part.column("html").to_pylist(), model)
                yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})

    rows = pages.select("page_id", "url", "html")
    types = {c: rows.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return (rows.mapInArrow(run, f"page_id {types['page_id']}, url {types['url']}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the crawl."""
    return extract_main_text(read_table(spark, data_dir, "pages"), fit_blocks())
