"""Main text of web pages, by markup and by differencing with the nearest page of the host."""

from __future__ import annotations

import bisect
import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.ordering import in_slices

# A quote opens a value only after "=", and a "<" outside one ends a tag that was never closed.  Nothing is tried twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|iframe|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>"
    r"|</?[a-z!?][^<>]*+>", re.S | re.I)
_ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[a-z]+")

PAGES_PER_BATCH = 1000

#: Elements that never hold main text.
ASIDE = {"nav", "footer", "aside", "form", "dialog"}
MAIN = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
SPACING = {"br", "td", "th"}
#: Elements that end where the next of their kind begins.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names in an element's class, id or role that mark it as no main text.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
               "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
               "widget"}
#: Words that such a name may have besides; any other makes it a remark on a layout, as in "no-comments".
PART_NAMES = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form",
              "global", "inner", "item", "items", "links", "list", "page", "posts", "section", "signup", "site", "slot",
              "thread", "top", "unit", "user", "wrap", "wrapper"}


def _named_aside(attributes: str) -> bool:
    """Whether one of the names in an element's class, id or role marks it as no main text."""
    for name in " ".join(_ATTRIBUTES.findall(attributes)).lower().replace('"', " ").replace("'", " ").split():
        words = set(_NAME.findall(name))
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | PART_NAMES:
            return True
    return False


def blocks(page: str) -> list[tuple[str, bool, bool]]:
    """The text blocks of a page in order: (text, in an article, in an element that holds no main text).

    Scripts, styles, comments and markup are gone, character references are
    decoded, and white space is one space.

    An article inside an element that is marked as no main text counts as
    marked too, unless it is the page's main one: no article stands outside,
    and it is longer than all unmarked text."""
    found: list[tuple[str, bool, bool]] = []
    wrapped: list[int] = []  # blocks of articles inside marked elements
    outer: tuple[int, int, str] | None = None  # the state around such an article
    parts: list[str] = []
    main, aside, aside_tag, at = 0, 0, "", 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            if outer and not aside:
                wrapped.append(len(found))
            found.append((text, main > 0, aside > 0 or outer is not None))

    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE and not (aside or token[4]):
            continue
        if aside and not token[2] and tag == aside_tag and tag in OPEN_ENDED:
            close()
            aside = 0
        named = bool(token[4]) and (not aside or tag in MAIN) and _named_aside(token[4])
        marked = tag in ASIDE or tag == "header" and not main or named
        if tag in SPACING:
            parts.append(" ")
        elif tag not in INLINE or aside and tag == aside_tag or marked and not token[2]:
            close()
        if tag in VOID or token[4].endswith("/"):
            continue
        if aside and tag in MAIN and not (token[2] or outer or named):
            outer, main, aside = (main, aside, aside_tag), 1, 0
        elif aside:
            aside += (-1 if token[2] else 1) if tag == aside_tag else 0
        elif not token[2] and marked and tag not in ("html", "body", *MAIN):
            aside, aside_tag = 1, tag
        elif tag in MAIN:
            main = max(0, main + (-1 if token[2] else 1))
            if outer and not main:
                (main, aside, aside_tag), outer = outer, None
    parts.append(page[at:])
    close()
    if wrapped and not any(main and not aside for _, main, aside in found):
        if sum(len(found[i][0]) for i in wrapped) > sum(len(text) for text, _, aside in found if not aside):
            for i in wrapped:
                found[i] = (found[i][0], True, False)
    return found


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of the longest common subsequence of two lists of lines.

    The n-th repeat of a line can only match the n-th one of the other list,
    so the time grows with the lines, not with the pairs of equal ones."""
    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {line: j for j, line in enumerate(numbered(b))}
    ends: list[int] = []   # smallest last place in b of a common subsequence of each length
    tails: list[int] = []  # its last place in a
    before: dict[int, int | None] = {}
    for i, line in enumerate(numbered(a)):
        if (j := places.get(line)) is not None:
            k = bisect.bisect_left(ends, j)
            before[i] = tails[k - 1] if k else None
            ends[k:k + 1], tails[k:k + 1] = [j], [i]
    shared, i = set(), tails[-1] if tails else None
    while i is not None:
        shared.add(i)
        i = before[i]
    return shared


def main_text(page: list[tuple[str, bool, bool]], neighbours: list[list[tuple[str, bool, bool]]]) -> str:
    """The main text of a page, given its blocks and those of the nearest pages.

    An article is taken whole, but for parts marked as something else.  A page
    without one loses the lines that it shares with a neighbour, unless most
    of its lines are shared: then the neighbour is a copy and says nothing."""
    if any(main and not aside for _, main, aside in page):
        return "\n".join(text for text, main, aside in page if main and not aside)
    lines, dropped = [text for text, _, _ in page], set()
    for other in neighbours:
        shared = common_lines(lines, [text for text, _, _ in other])
        if 2 * sum(len(lines[i]) for i in shared) < sum(map(len, lines)):
            dropped |= shared
    return "\n".join(text for i, (text, _, aside) in enumerate(page) if not aside and i not in dropped)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Pages are sorted by host and URL path, and each is compared with the page
    before and after it, if they are of the same host; see ``main_text``.  One
    shuffle deals the pages into runs of neighbours, so a host of any size is
    spread over many tasks.  A null html or a page without main text gives an
    empty text.  Pages without a URL share one empty host; repeated rows are
    neighbours, and as copies don't affect each other.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | None]:
        yield None
        for batch in batches:
            for page_id, url, page, host, part, place in zip(*(column.to_pylist() for column in batch.columns)):
                yield page_id, url, (host, part), place, blocks(page)
        yield None

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, out = deque(maxlen=3), []
        for row in rows(batches):
            window.append(row)
            if len(window) == 3 and window[1][3] == 0:
                before, (page_id, url, group, _, page), after = window
                text = main_text(page, [other[4] for other in (before, after) if other and other[2] == group])
                out.append({"page_id": page_id, "url": url, "text": text, "n_chars": len(text)})
            if out and (row is None or len(out) == PAGES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []

    address = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(address, r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    last = F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"), host.alias("host"),
                         F.concat_ws("\u0001", host, path, last).alias("address"))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
    return (in_slices(keyed, "address", ties="html").select("page_id", "url", "html", "host", "slice", "place")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
