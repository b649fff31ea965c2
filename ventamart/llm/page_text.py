"""Main text of web pages: the contiguous region with the highest score.

Every word of a page scores by where it stands (in a paragraph, in a link of a list, ...)
and every tag costs something. The weights are learned from pages that mark their article
themselves. One scan over the page finds the run of words and tags with the largest sum;
its text is the article, without the parts inside it that are never article text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .corpus import read_table

#: Pages the weights are learned from at most, chosen by a hash of their id.
MAX_TRAINING_PAGES = 2_000

#: Comments, tags and texts. Quotes count only after an equals sign. A tag without its end before
#: the next ``<`` is text, so no character is read more than a few times.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)"""
                    r"""((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+)>|[^<]+|<""", re.S)
#: Elements whose content is not text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "select", "title", "svg", "iframe", "object"}
#: Those whose content has no tags: only their own end tag counts.
_PLAIN = {name: re.compile(rf"</{name}(?:[\s/][^<>]*+)?>", re.I)
          for name in ("script", "style", "noscript", "textarea", "title", "iframe")}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}
#: Elements, and words in an element's class, id or role, that never hold article text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "option", "optgroup"}
_ASIDE_WORD = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
               r"masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|repl(?:y|ies)|"
               r"share|sharing|sidebar|social|sponsor[a-z]*|subscribe|widget)")
#: Words that may stand beside them in a name: ``comment-list`` is left out, ``no-comments`` is not.
_PLACE_WORD = (r"(?:area|articles?|bar|block|box|buttons?|container|form|icons?|inner|items?|left|links?|list|"
               r"main|posts?|primary|right|secondary|section|site|top|bottom|wrap|wrapper|[0-9][0-9a-z]*)")
_ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE_WORD}[_-]+)*{_ASIDE_WORD}"
                          rf"(?:[_-]+(?:{_ASIDE_WORD}|{_PLACE_WORD}))*(?!\S)", re.I)
#: What follows an article may have more words than it.
_AFTER_NAMES = re.compile(r"(?<![a-z])(?:comments?|disqus|footer|repl(?:y|ies))(?![a-z])", re.I)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
_ARTICLE = {"article", "main"}
#: An element that ends where another one of its kind begins; an option ends at any other element.
_CLOSED_BY_NEXT = {"p", "li", "td", "tr", "dd", "dt"}
_OPTIONS = {"option", "optgroup"}


@dataclass(eq=False, slots=True)
class Element:
    """An element of the page, with what holds for everything inside it."""

    tag: str
    parent: Element | None = None
    block: str = "body"
    linked: bool = False
    article: bool = False
    aside: bool = False
    #: Whether it is, or is inside, an aside by its tag.
    outside: bool = False
    #: Whether it may turn out to be a wrapper of the whole page.
    wrapper: bool = False
    #: Words outside links.
    words: int = 0


def _open(name: str, attributes: str, parent: Element) -> Element:
    names = " ".join(value.strip("\"'") for _, value in _NAMES.findall(attributes))
    named = [] if name in ("html", "body", *_ARTICLE) else [m.group() for m in _ASIDE_NAMES.finditer(names)]
    outside = name in _ASIDE - {"form"} or name == "header" and not parent.article
    return Element(
        name, parent, block=parent.block if name in _INLINE else name,
        linked=parent.linked or name == "a", article=parent.article or name in _ARTICLE,
        aside=outside or name == "form" or bool(named), outside=parent.outside or outside,
        wrapper=not outside and not any(map(_AFTER_NAMES.search, named)))


def _settle_asides(elements: list[Element]) -> None:
    """Set ``aside`` for all that is inside such an element, and clear it for wrappers.

    An element around the page's first marked article, or around most of its words, is
    no aside, whatever its name. ``elements`` has parents before their children.
    """
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    around = next((element for element in elements if element.tag in _ARTICLE and not element.outside), None)
    while around:
        around.aside, around = False, around.parent
    for element in elements[1:]:
        if element.wrapper and 2 * element.words > elements[0].words:
            element.aside = False
        element.aside |= element.parent.aside


@dataclass
class Piece:
    """A tag, or the text between two tags."""

    feature: str
    text: str = ""
    words: int = 0
    aside: bool = False
    article: bool = False


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags, comments and texts in order, without what stands inside scripts and the like."""
    at = 0
    while match := _TOKEN.match(page, at):
        yield match
        at = match.end()
        end, name, rest = match.group(1, 2, 3)
        if name and not end and name.lower() in _PLAIN and not rest.rstrip().endswith("/"):
            found = _PLAIN[name.lower()].search(page, at)
            at = found.end() if found else len(page)


def pieces(page: str) -> list[Piece]:
    """Tags and texts of a page in order; scripts, styles and comments are left out.

    Unclosed and misplaced tags are taken as browsers take them, roughly: an end tag
    closes what is open inside its element, and stray ones are ignored. A list of choices or
    an embedded object that is never closed hides nothing of what follows.
    """
    top = Element("")
    elements, found, raw = [top], [], ""
    opened, last = Counter(), {}

    def leave(element: Element) -> Element:
        opened[element.tag] -= 1
        return element.parent

    for match in _tokens(page):
        end, name, rest = match.group(1, 2, 3)
        name = name and name.lower()
        if raw:
            if end and name == raw:
                raw = ""
            continue
        if not name:
            text = match.group()
            if text.startswith(("<!", "<?")):
                continue
            words = len(text.split())
            top.words += 0 if top.linked else words
            found.append((top, Piece(f"{'link' if top.linked else 'words'} in {top.block}", text, words,
                                     article=top.article)))
            continue
        place = top
        if end:
            if opened[name]:
                while top.tag != name:
                    top = leave(top)
                place, top = top, leave(top)
        elif name in _RAW:
            if name not in _PLAIN and not rest.rstrip().endswith("/"):
                if name not in last:
                    last[name] = max((m.start() for m in re.finditer(f"</{name}", page, re.I)), default=-1)
                raw = name if last[name] > match.start() else ""
            continue
        elif name not in _VOID:
            while top.tag in _OPTIONS and (name not in _OPTIONS or name == top.tag):
                top = leave(top)
            if top.tag == name and name in _CLOSED_BY_NEXT:
                top = leave(top)
            place = top = _open(name, rest, top)
            opened[name] += 1
            elements.append(top)
        found.append((place, Piece(f"</{name}>" if end else f"<{name}>", article=top.article)))
    _settle_asides(elements)
    for element, piece in found:
        piece.aside = element.aside
    return [piece for _, piece in found]


@dataclass(frozen=True)
class PageModel:
    """Scores by feature; a feature that no labelled page has gets a plain default."""

    scores: dict[str, float]

    def score(self, piece: Piece) -> float:
        if piece.aside:
            # Left out anyway; a short one must not cut an article in two, so its tags are free.
            return -0.1 * piece.words
        if piece.words or piece.text:
            default = -1.0 if piece.feature.startswith("link") else 1.0
            return self.scores.get(piece.feature, default) * piece.words
        return self.scores.get(piece.feature, -0.5)

    def extract(self, page: str | None) -> str:
        """The article's blocks, joined by an empty line; empty if the page has no text."""
        found = pieces(page or "")
        best, total, start, region = 0.0, 0.0, 0, (0, 0)
        for place, piece in enumerate(found):
            if total <= 0:
                total, start = 0.0, place
            total += self.score(piece)
            if total > best:
                best, region = total, (start, place + 1)
        return "\n\n".join(blocks(found[slice(*region)]))


def blocks(found: Iterable[Piece]) -> Iterator[str]:
    """Texts between block tags, with references decoded and white space made single."""
    parts: list[str] = []
    for piece in [*found, Piece("</body>")]:
        if piece.text:
            if not piece.aside:
                parts.append(html.unescape(piece.text))
        elif piece.feature.strip("</>") == "br":
            parts.append(" ")
        elif piece.feature.strip("</>") not in _INLINE:
            text = " ".join("".join(parts).split())
            if text:
                yield text
            parts = []


def _observe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    inside, outside = Counter(), Counter()
    for frame in frames:
        for page in frame["html"]:
            for piece in pieces(page):
                (inside if piece.article else outside)[piece.feature] += piece.words or not piece.text
    features = sorted({*inside, *outside})
    yield pd.DataFrame({"feature": features, "inside": [inside[f] for f in features],
                        "outside": [outside[f] for f in features]}).astype(
        {"feature": str, "inside": int, "outside": int})


def train_page_model(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> PageModel:
    """Weights from at most ``max_pages`` pages that mark their article (``<article>``, ``<main>``).

    Pages without an id are not learned from.

    A word's weight is the log odds of its place being in the article, from -4 to 4. A
    tag's weight is never positive. Without any such page the defaults stand.
    """
    ship_package(pages.sparkSession)
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select("page_id", "html")
    # Only ids are sorted; at most max_pages of them: a broadcast of proven size.
    chosen = (marked.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(F.lit(1))
              .orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages).select("page_id"))
    marked = (marked.join(F.broadcast(chosen), "page_id")
              .groupBy("page_id").agg(F.min("html").alias("html")))
    # The bounded sample has a bounded number of features.
    counts = (marked.select("html").mapInPandas(_observe, "feature string, inside bigint, outside bigint")
              .groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .collect())
    scores = {}
    for feature, inside, outside in counts:
        odds = max(-4.0, min(4.0, log((inside + 1) / (outside + 1))))
        scores[feature] = odds if feature[0] != "<" else min(odds / 4, 0.0) - 0.1
    return PageModel(scores)


def with_main_text(df: DataFrame, model: PageModel, page: str = "html", name: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page; empty for null pages and pages without text."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.extract(value.as_py()) for value in values], pa.string())

    return df.withColumn(name, extract(F.col(page)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, source_dir, "pages")
    found = with_main_text(pages.select("page_id", "url", "html"), train_page_model(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
