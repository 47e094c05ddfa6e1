"""The main text of web pages, by the distribution of text over line blocks.

Markup is stripped to lines, one per block element. Elements that never belong to an
article leave a gap of empty lines. The text lengths of `BLOCK` consecutive lines are
summed at every line: a surge point is a line where the sum rises from zero, a dive
point one where it has fallen to zero. Text between surge and dive points is kept if
it is dense enough beside the densest stretch of the page. Article and main elements give
their lines more weight. Short stretches are kept where they belong to dense ones: in the
same article, between them, or from the headline on.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BLOCK = 3
MIN_DENSITY = 0.2
FRAME_WEIGHT = 2

# Elements whose text is no running text of the page.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea "
    "iframe object svg canvas audio video dialog menu".split())
# Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
# Names in class, id and role that mark what is not the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted "
    "related share sharing sidebar social sponsor sponsored subscribe widget".split())
# Readers may write more than the author: after an article, these go whatever they hold.
REPLIES = frozenset(("comment", "comments", "disqus"))
FRAMES = ("article", "main")
# Parts of names that say nothing about the content: ad-slot is an advert, has-sidebar no sidebar.
NEUTRAL = frozenset(
    "area article bar block body bottom box button buttons center column container content desktop global group holder "
    "icons inner item items left links list main mobile module outer page panel post posts primary right row secondary "
    "section site slot small top unit wrap wrapper zone".split())

# As in browsers, a tag ends at the first > outside a quoted value, or else with the page;
# nothing is read twice, whatever is left open.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(script|style|textarea|title)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)", re.I | re.S)
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _marks(naming: list[str]) -> set[str]:
    """The listed words in names that hold nothing but listed and neutral ones."""
    found: set[str] = set()
    for name in " ".join(x.strip("\"'") for x in naming).lower().split():
        parts = set(re.split("[-_]+", name.strip("-_")))
        if parts <= MARKS | NEUTRAL:
            found |= parts & MARKS
    return found


class Line(NamedTuple):
    """Text, its length outside links, the article and main elements around it, and
    whether it is a headline."""

    text: str
    loose: int
    frames: tuple[int, ...]
    headline: bool = False


def _lines(page: str) -> list[Line]:
    tags = list(_TAG.finditer(page))
    closes: dict[int, int] = {}
    waiting: dict[str, list[int]] = {}
    # text outside links, article and main elements, and headlines, before each tag
    loose_before, frames_before, headlines_before = [0], [0], [0]
    at = link = 0
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        loose_before.append(loose_before[-1] + (0 if link else len(page[at: tag.start()].strip())))
        frames_before.append(frames_before[-1] + (name in FRAMES and not tag[2]))
        headlines_before.append(headlines_before[-1] + (name == "h1" and not tag[2]))
        at = tag.end()
        if name == "a":
            link = 0 if tag[2] else 1
        if name:
            if not tag[2]:
                waiting.setdefault(name, []).append(i)
            elif waiting.get(name):
                closes[waiting[name].pop()] = i
    all_loose = loose_before[-1] + len(page[at:].strip())

    def foreign(i: int, name: str) -> bool:
        """Whether the element that tag i opens is no part of the article."""
        end = closes[i]
        naming = _NAMING.findall(tags[i][4]) if "=" in tags[i][4] else ()
        marks = _marks(naming)
        framed = frames_before[end] > frames_before[i]
        if marks & REPLIES:
            return not framed or frames_before[i] > 0
        if framed:
            return False
        if name in SKIPPED and name != "form" or name == "header" and not frames:
            return True
        # around the text itself a name means nothing, unless an article stands elsewhere
        share = (loose_before[end + 1] - loose_before[i + 1]) / max(all_loose, 1)
        whole = share > 0.9 or share > 0.5 and headlines_before[end] > headlines_before[i]
        return (name == "form" or bool(marks)) and not (whole and (frames or not frames_before[-1]))

    lines: list[Line] = []
    text: list[str] = []
    frames: tuple[int, ...] = ()
    loose = link = 0
    headline = False

    def end_line(gap: bool = False) -> None:
        nonlocal loose
        if line := " ".join("".join(text).split()):
            lines.append(Line(line, loose, frames, headline))
        if gap:
            lines.extend([Line("", 0, frames)] * BLOCK)
        text.clear()
        loose = 0

    at, i = 0, 0
    while i <= len(tags):
        tag = tags[i] if i < len(tags) else None
        if run := page[at: tag.start() if tag else len(page)]:
            run = html.unescape(run) if "&" in run else run
            text.append(run)
            if not link:
                loose += len(run.strip())
        if tag is None:
            break
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            i += 1
            continue
        if not tag[2] and i in closes and name not in ("html", "body", *FRAMES) and foreign(i, name):
            end_line(gap=True)
            i = closes[i]
            at = tags[i].end()
            i += 1
            continue
        if name in BLOCKS:
            end_line(gap=name in FRAMES)
            if name in FRAMES:
                frames = frames[:-1] if tag[2] else (*frames, i)
            headline = name == "h1" and not tag[2]
        elif name in ("br", "td", "th"):
            text.append(" ")
        elif name == "a":
            link = 0 if tag[2] else 1
        i += 1
    end_line()
    return lines


class Stretch(NamedTuple):
    """Lines from a surge point to a dive point, and the largest block sum."""

    low: int
    high: int
    peak: int
    frames: tuple[int, ...]


def _belongs(i: int, stretches: list[Stretch], dense: list[int], headlines: set[int]) -> bool:
    """Whether a short stretch is part of the text that the dense ones hold."""
    frames = stretches[i].frames
    if frames and any(stretches[d].frames[: len(frames)] == frames for d in dense):
        return True
    # beside it: in no article, or each in an article of its own
    beside = [d for d in dense if len(stretches[d].frames) == len(frames) and stretches[d].frames[:-1] == frames[:-1]]
    if not beside or i > beside[-1]:
        return False
    if i > beside[0]:
        return True
    return not frames and (i == beside[0] - 1 or i >= max((h for h in headlines if h < beside[0]), default=beside[0]))


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    An element that is never closed is not taken out, nor one that holds an article or
    main element, or that only its name marks and that holds nearly all text, or most of it
    with the headline, on a page without an article elsewhere. Readers'
    comments are taken out all the same.
    """
    if not page:
        return ""
    lines = _lines(page)
    # in an article, lines of links alone do not end a stretch
    sizes = [FRAME_WEIGHT * x.loose + bool(x.text) if x.frames else x.loose for x in lines]
    sums = [sum(sizes[i: i + BLOCK]) for i in range(len(sizes))]
    stretches: list[Stretch] = []
    surge = None
    for i, total in enumerate([*sums, 0]):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            stretches.append(Stretch(surge, i, max(sums[surge:i]), lines[i - 1].frames))
            surge = None
    least = MIN_DENSITY * max((s.peak for s in stretches), default=0)
    dense = [i for i, s in enumerate(stretches) if s.peak >= least]
    headlines = {i for i, s in enumerate(stretches) if not s.frames and any(x.headline for x in lines[s.low: s.high])}
    return "\n\n".join(
        line.text for i, s in enumerate(stretches) if s.peak >= least or _belongs(i, stretches, dense, headlines)
        for line in lines[s.low: s.high] if line.text)


def extract_main_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """All columns of `pages` but the markup, with `text` (empty where a page has none)
    and `n_chars`, its number of code points. Columns of these names are replaced.
    Null and empty pages give an empty text; repeated pages are each returned."""
    @F.pandas_udf(StringType())
    def extract(column):
        return column.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (markup, text, "n_chars")]
    found = pages.select(*kept, extract(F.col(markup).cast("string")).alias(text))
    return found.withColumn("n_chars", F.length(text).cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
