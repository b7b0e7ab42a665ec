"""Main text of web pages by paths that the pages of a host agree on.

Every page's containers are scored by the running text they hold, and its best one votes for its
generalised tag-and-class path. A path that is the best on most pages that have it is an article
path; a host has one or more per template. Each page is then read again at the article path that
holds most of its text, widened to the article around it. A page without one, or whose best path
is new to the host, is judged by its own text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.common import staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-z][a-z0-9:-]*)(?P<attrs2>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden)\b"
                       r"(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTAINERS = frozenset("html body main article section div td blockquote center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre table thead tbody tfoot tr figure figcaption hr "
    "address details summary fieldset header footer nav aside form menu dialog head".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACED = frozenset("br td th img".split())
DROPPED_TAGS = frozenset("head nav footer aside form button select textarea dialog menu object "
                         "canvas audio video map".split())
# Words in class, id and role values that suggest page furniture. Page builders call every part
# of an article a widget, so that word is none of them.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice notification pager pagination paywall popup "
    "promo promotion recommended related replies reply search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar".split())
# Those of them that may also name what a part of an article is about.
TOPICS = frozenset("advertising disclaimer menu navigation newsletter notification recommended related replies reply "
                   "search share sharing social sponsor subscription".split())
RUNNING_TEXT = 100  # characters outside links that tell such a part from a list of links or buttons
# Names of reader comments, which may be longer than the article.
READERS = re.compile(r"(?<!\S)(?:comments?|reply|replies|disqus)(?![a-z])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_SIBLING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
                     "td": ("td", "th"), "th": ("td", "th")}
PATH_LEVELS = 8
LEAST_SHARE = 0.01  # of a host's pages that have a path, for the host to have a say on it
ARTICLES = {"main": 1, "article": 2}
KEEP, HEADINGS_ONLY, TOPIC, NAMED, COMMENTS, DROP = range(6)


class Page:
    """Containers (parent, path) and text blocks (container, text, link characters) of a page.

    Elements named like furniture are left out, except those in ``misnamed`` (by their order).
    """

    def __init__(self, source: str, misnamed: frozenset[int] = frozenset()):
        self.parents, self.paths = [-1], [""]
        self.blocks: list[tuple[int, str, int]] = []
        self.titled: set[int] = set()  # containers with a main heading of their own
        self.titles: list[int] = []  # blocks that are main headings
        # Elements named like furniture: the one around, whether an article is, and the kind.
        self.named: list[tuple[int, bool, int]] = []
        self.named_text: Counter = Counter()
        self.article_text = 0
        # Open elements: (tag, container, what to keep, innermost named element, article around).
        stack = [("", 0, KEEP, -1, 0)]
        text: list[str] = []
        linked = anchors = 0

        def flush():
            nonlocal linked
            if text:
                _, node, keep, name, article = stack[-1]
                words = " ".join(html.unescape("".join(text)).split())
                heading = any(t[0] in HEADINGS for t in stack[-3:])
                if words and (keep == KEEP or keep == HEADINGS_ONLY and heading):
                    self.blocks.append((node, words, linked))
                    if any(t[0] == "h1" for t in stack[-3:]):
                        self.titled.add(node)
                        self.titles.append(len(self.blocks) - 1)
                    self.article_text += max(0, len(words) - 2 * linked) * (article > 0)
                elif words and name >= 0:
                    self.named_text[name, article > 0] += max(0, len(words) - 2 * linked)
                text.clear()
            linked = 0

        for token in TOKEN.finditer(source):
            piece = token["text"]
            if piece is not None:
                if stack[-1][2] != DROP:
                    text.append(piece)
                    linked += len(piece) * (anchors > 0)
                continue
            tag = (token["tag"] or token["tag2"] or "").lower()
            if not tag:
                continue
            block = tag in BLOCKS
            if tag in SPACED:
                text.append(" ")
            if block:
                flush()
            if token["close"] or token["close2"]:
                anchors = max(0, anchors - 1) if tag == "a" else anchors
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if at:
                    if not block:
                        flush()
                    del stack[at:]
                continue
            anchors += tag == "a"
            if tag in VOID:
                continue
            attrs = token["attrs"] or token["attrs2"] or ""
            if block:
                if stack[-1][0] == "p":
                    stack.pop()
                if stack[-1][0] in CLOSED_BY_SIBLING.get(tag, ()):
                    stack.pop()
            _, node, keep, name, article = stack[-1]
            own, label = KEEP, ""
            if attrs.strip(" /"):
                titled = tag in HEADINGS or tag == "section" and article == ARTICLES["article"]
                own, label = _attributes(attrs, titled)
            if tag in ("html", "body", "main"):
                own = KEEP
            elif tag in DROPPED_TAGS or tag == "header" and not article:
                own = DROP
            elif own in (TOPIC, NAMED, COMMENTS) and keep < DROP:
                self.named.append((name, article > 0, own))
                name = len(self.named) - 1
                own = KEEP if name in misnamed else own
            if tag == "header":
                own = max(own, HEADINGS_ONLY)
            if not block and own == KEEP:
                continue
            if not block:
                flush()
            if tag in CONTAINERS:
                steps = self.paths[node].split(">")[-PATH_LEVELS + 1:] if node else []
                self.parents.append(node)
                self.paths.append(">".join([*steps, tag + label]))
                node = len(self.parents) - 1
            stack.append((tag, node, max(keep, own), name, max(article, ARTICLES.get(tag, 0))))
        flush()

    def misnamed(self) -> frozenset[int]:
        """Elements named like furniture that hold the article or most of the running text.

        Where an article has text of its own, only elements inside it can be misnamed. Reader
        comments may well be the longest text, so they count only if they hold the article. A part of an
        article whose name may be its topic is misnamed if it has running text.
        """
        free = sum(max(0, len(text) - 2 * linked) for _, text, linked in self.blocks)
        total = free + sum(self.named_text.values())
        found = set()
        for name, (_, inside, kind) in enumerate(self.named):
            article, other = self.named_text[name, True], self.named_text[name, False]
            if (inside or not self.article_text) and (
                    kind != COMMENTS and 2 * (article + other) > total or not inside and article > free
                    or kind == TOPIC and article >= RUNNING_TEXT):
                while name >= 0:
                    found.add(name)
                    name = self.named[name][0]
        return frozenset(found)

    def scores(self) -> list[float]:
        """Running text per container; what lies deeper counts half per level, up to two."""
        scores = [0.0] * len(self.parents)
        for node, text, linked in self.blocks:
            worth = max(0.0, len(text) - 2.0 * linked)
            for share in (1.0, 0.5, 0.25):
                if node <= 0:
                    break
                scores[node] += worth * share
                node = self.parents[node]
        return scores

    def shares(self) -> dict[str, float]:
        """Score of every path that holds running text."""
        shares: Counter = Counter()
        for path, score in zip(self.paths, self.scores()):
            if score:
                shares[path] += score
        return shares

    def articles(self) -> list[int]:
        """For every container the article around it, or else the main part or what is headed by an h1."""
        around = [(0, 0, 0)]
        for node in range(1, len(self.parents)):
            article, main, titled = around[self.parents[node]]
            tag = self.paths[node].rpartition(">")[2].partition(".")[0]
            around.append((node if tag == "article" else article, node if tag == "main" else main,
                           node if node in self.titled else titled))
        return [article or main or titled or node for node, (article, main, titled) in enumerate(around)]

    def text(self, known: dict[str, bool]) -> str:
        """Blocks of the page's article; ``known`` tells whether the host's paths are article paths."""
        shares = self.shares()
        best = max(shares, key=shares.__getitem__, default="")
        agreed = [p for p in shares if known.get(p, p == best)]
        path = max(agreed, key=shares.__getitem__, default=best)
        articles = self.articles()
        chosen = {articles[i] for i, p in enumerate(self.paths) if p == path}
        inside = [0 in chosen]
        for node in range(1, len(self.parents)):
            inside.append(node in chosen or inside[self.parents[node]])
        kept = [i for i, (node, *_) in enumerate(self.blocks) if inside[node]]
        # A title in a box of its own belongs to the article, and so does unlinked text from there to it.
        before = [i for i in self.titles if kept and i < kept[0]]
        if before and not set(self.titles).intersection(kept):
            kept = [before[-1], *(i for i in range(before[-1] + 1, kept[0]) if not self.blocks[i][2]), *kept]
        return "\n".join(self.blocks[i][1] for i in kept)


def read_page(source: str | None) -> Page:
    """A page, read again if names like furniture hid its article."""
    page = Page(source or "")
    misnamed = page.misnamed() if page.named else None
    return Page(source or "", misnamed) if misnamed else page


def _attributes(attrs: str, titled: bool) -> tuple[int, str]:
    """What to keep of an element by its attributes, and the generalised class label.

    The id of a ``titled`` element is made from its heading, so only reader comments go by it.
    """
    own, label = KEEP, ""
    for name, *values in ATTRIBUTE.findall(attrs):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden":
            own = DROP if name == "hidden" or value.lower() == "true" else own
            continue
        if titled and name == "id":
            own = max(own, COMMENTS if READERS.fullmatch(value) else KEEP)
        elif READERS.search(value):
            own = max(own, COMMENTS)
        else:
            named = FURNITURE.intersection(map(str.lower, WORD.findall(value)))
            own = max(own, NAMED if named - TOPICS else TOPIC if named else KEEP)
        if name == "class" and value.strip():
            label = "." + re.sub(r"\d+", "#", value.split()[0].replace(">", ""))
    return own, label


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and path the pages that have it and those where it is the best; path "" is any page."""
    for batch in batches:
        pages: Counter = Counter()
        best: Counter = Counter()
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            shares = read_page(source.as_py()).shares()
            pages.update((host, path) for path in ["", *shares])
            if shares:
                best[host, max(shares, key=shares.__getitem__)] += 1
        yield pa.record_batch([pa.array([k[0] for k in pages], pa.string()),
                               pa.array([k[1] for k in pages], pa.string()),
                               pa.array(list(pages.values()), pa.int64()),
                               pa.array([best[k] for k in pages], pa.int64())],
                              ["host", "path", "pages", "best"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [read_page(source.as_py()).text(dict(known or ()))
                 for source, known in zip(batch.column("html"), batch.column("known").to_pylist())]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"),
                               pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page: (``page_id``, ``url``, ``text``).

    Text blocks come in page order, one per line, with character references decoded and
    white space folded. Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out; headings in an article's own header stay.
    A null or empty page, or one without text, gives an empty text. Pages without a
    readable host are judged one by one. Other columns are ignored and repeated rows stay.

    Votes are added up within each batch before the shuffle, so a host that owns much of
    the table costs no more than others.
    """
    keyed = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    votes = staged(keyed.where("host is not null").select("host", "html")
                   .mapInArrow(_votes, "host string, path string, pages long, best long")
                   .groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("best").alias("best"))
                   .where("best > 0 or path = ''"), "host-votes")
    hosts = votes.where("path = ''").select("host", F.col("pages").alias("all_pages"))
    known = staged(votes.where("best > 0").join(hosts, "host")
                   .where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
                   .groupBy("host").agg(F.map_from_entries(F.collect_list(
                       F.struct("path", F.expr("2 * best > pages")))).alias("known")), "host-paths")
    return (keyed.join(known, "host", "left").select("page_id", "url", "html", "known")
            .mapInArrow(_texts, "page_id long, url string, text string"))
