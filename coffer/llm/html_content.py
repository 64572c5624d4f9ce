"""Main text of web pages, as the best-scoring stretch of a page.

A page is read as a sequence of words and tags.  Each has a weight by its kind:
above zero if that kind is commoner in articles than around them, below zero
otherwise.  The contiguous stretch with the highest sum, found in one scan, is
the article.  The weights come from labelled pages: those that mark their article
with an ``article`` or ``main`` element, of which a bounded sample is counted.

Scripts, styles and comments are no part of a page's text.  Menus, forms, adverts and the
like are known by their element or class; their words weigh against a stretch, and are
left out should it contain them.  So are articles within them, such as comments and teasers.

Defined cases: a null or empty page, or one without article words, gives an
empty text; end tags that HTML lets a page leave out are implied; markup that is
cut off or unbalanced is read as far as it goes; rows
repeat as in the input; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table

#: Elements whose content isn't text of the page.
RAW = "script|style|noscript|template|svg|title|iframe|object|select|textarea"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<({RAW})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
#: Tags that a head can hold; any other one, or text, ends it.
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes"}
HEAD_END = re.compile(r"</head\s*>|<body\b", re.IGNORECASE)
#: Elements around articles, and names in class or id that tell the same.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
AROUND_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|"""
    r"""breadcrumbs?|comments?|respond|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|"""
    r"""related|footer|header|search|login|complementary|contentinfo)(?![a-z])""",
    re.IGNORECASE,
)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}
#: Elements that hold the whole page, and those whose name may say header for a good reason.
FRAMES, HEADINGS = {"html", "body"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Names of elements that stay out however much text they hold.
NEVER_FRAMES = re.compile(r"(?:comments?|respond|menu|nav\w*)$", re.IGNORECASE)
CELLS, ROWS = {"td", "th"}, {"tr", "tbody", "thead", "tfoot"}
BLOCKS = CELLS | ROWS | set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table ul".split()
)
#: Elements that can lack an end tag: the tags that end them, and the elements inside them where such tags don't.
ENDED_BY = {
    "p": (BLOCKS, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": (ROWS, {"table"}),
    "td": (CELLS | ROWS, {"table"}),
    "th": (CELLS | ROWS, {"table"}),
}
#: Counts of kinds in and around articles that stand for labelled pages before any is seen.
PRIOR = {"word": (50, 5), "link word": (2, 5), "outside word": (1, 50), "p": (5, 1), "h1": (2, 1), "li": (1, 2), "a": (1, 3)}
#: So many labelled pages are counted, or at least half as many where there are more.
SAMPLE = 1000
#: So many kinds get a weight, the commonest ones.
KINDS = 1000
#: No kind weighs less, so that an aside doesn't cut an article in two.
LOWEST = -3.0

Token = tuple[str, str | None, bool]


class Item(NamedTuple):
    """A tag (``step`` is 1 where it opens, -1 where it closes, else 0) or a text, whose name is empty."""

    name: str
    step: int
    content: str


def page_items(page: str) -> Iterator[Item]:
    """The tags and texts of a page, without its head and what isn't text."""
    at = 0
    head = None  # whether the head is open; None before it
    while match := TOKEN.search(page, at):
        if match.start() > at:
            text = page[at : match.start()]
            head = head and not text.strip()
            yield Item("", 0, text)
        at = match.end()
        if head and match[1] and at == len(page) and (end := HEAD_END.search(page, match.start())):
            at = end.start()  # an element of the head that was never closed ends with it
        name = (match[3] or "").lower()
        if not name:
            continue
        if name == "head":
            head = head is None and not match[2]
            continue
        if head and name in HEAD:
            continue
        if name != "html":
            head = False
        yield Item(name, -1 if match[2] else 0 if name in VOID else 1, match[4])
    if at < len(page):
        yield Item("", 0, page[at:])


def page_tokens(page: str) -> Iterator[Token]:
    """Kind, text (None for a tag) and whether it lies in an element marked as the article."""
    items = list(page_items(page))
    upto = [0, *accumulate(0 if item.name else len(item.content.strip()) for item in items)]
    links = inside = around_until = 0
    for i, (name, step, content) in enumerate(items):
        outside = i < around_until
        if not name:
            yield "outside word" if outside else "link word" if links else "word", content, inside > 0 and not outside
            continue
        if name in ARTICLE and not outside:
            inside = max(0, inside + step)
        elif step == 1 and not outside:
            around_until = _end_around(items, i, upto, inside > 0)
        if name == "a":
            links = max(0, step)
        yield name, None, inside > 0 and i >= around_until


def _end_around(items: list[Item], start: int, upto: list[int], inside: bool) -> int:
    """Where the element around articles that opens at ``start`` ends; 0 if it is none.

    ``upto`` has the characters of text before each item.  Names can mislead: those of a page's body count
    for nothing, and an element that holds most of the text is the page's frame, whatever its name
    says, unless it is a menu or holds comments.
    """
    name, _, attributes = items[start]
    named = AROUND_NAMES.search(attributes)
    element = name in AROUND and not (inside and name == "header")
    if name in FRAMES or not (named or element) or (name in HEADINGS and named and named[0].lower().endswith("header")):
        return 0
    depth, end, article = 1, start + 1, None
    while end < len(items) and depth:
        other, step, _ = items[end]
        if other:
            depth = _depth_after(other, step, name, depth)
            if article is None and other in ARTICLE and step == 1:
                article = end
        end += 1
    if depth and article is not None:
        end = article  # an element that was never closed ends at an article
    elif not depth and items[end - 1].step == 1:
        end -= 1  # the tag that ended it belongs to what follows
    frame = upto[end] - upto[start] > upto[-1] / 2
    if frame and (name == "form" or not element and not NEVER_FRAMES.search(named[0])):
        return 0
    return end


def _depth_after(name: str, step: int, around: str, depth: int) -> int:
    """How deep a page is in an element around articles after the next tag; 0 outside."""
    if around not in ENDED_BY:
        return depth + step * (name == around)
    ends, holders = ENDED_BY[around]
    if name in holders:
        return depth + step
    return 0 if depth == 1 and name in ends else depth


def best_stretch(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; of equals, the first."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of a page's best stretch, joined by empty lines."""
    tokens = list(page_tokens(page or ""))
    scores = [weights.get(kind, 0.0) * (1 if text is None else len(text.split())) for kind, text, _ in tokens]
    start, end = best_stretch(scores)
    blocks = [[]]
    for kind, text, _ in tokens[start:end]:
        if text is not None:
            if kind != "outside word":
                blocks[-1].append(text)
        elif kind == "br":
            blocks[-1].append(" ")
        elif kind not in INLINE:
            blocks.append([])
    joined = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(block for block in joined if block)


def learn_weights(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Log-odds of each kind of word or tag in articles, from about ``sample`` labelled pages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for page in batch.column(0):
                for kind, text, inside in page_tokens(page.as_py()):
                    counts[kind, inside] += 1 if text is None else len(text.split())
        rows = [{"kind": k, "inside": i, "n": n} for (k, i), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)\\b")).select("html")
    # chosen by what they hold, so that reruns agree and no page has to move
    thinning = -(-labelled.count() // sample)
    labelled = labelled.where(F.pmod(F.xxhash64("html"), F.lit(max(1, thinning))) == 0)
    counted = labelled.mapInArrow(count, "kind string, inside boolean, n long")
    counts = {kind: list(pair) for kind, pair in PRIOR.items()}
    sides = [F.sum(F.when(side, F.col("n")).otherwise(0)).alias(name) for name, side in (("in", F.col("inside")), ("out", ~F.col("inside")))]
    for row in counted.groupBy("kind").agg(*sides).orderBy(F.desc(F.col("in") + F.col("out")), "kind").limit(KINDS).collect():
        pair = counts.setdefault(row["kind"], [0, 0])
        pair[0] += row["in"]
        pair[1] += row["out"]
    inside, outside = (sum(pair[i] for pair in counts.values()) for i in (0, 1))
    odds = {k: math.log((a + 1) / (inside + 2)) - math.log((b + 1) / (outside + 2)) for k, (a, b) in counts.items()}
    return {k: max(LOWEST, weight) for k, weight in odds.items()}


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return texts(page)


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, root, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html"), learn_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
