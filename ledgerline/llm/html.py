"""Main text of web pages, by their markup and by comparison with the nearest page.

Text in scripts, menus, footers, adverts or forms is never the article.  What is left still holds
boilerplate.  Pages of a host are sorted by path, each page is compared with the nearest one that is
not a copy or near copy of it, and the lines that both have in the same order, their longest common
subsequence, are deleted.  Articles repeat passages too, so markup has a say: paragraphs, headings and
other elements of text within an ``article`` or ``main`` element stay.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text as T
from ledgerline.llm.tables import sent_if_small, stored
from ledgerline.llm.urls import host_of, path_of

#: A comment, an element whose content is not markup, a tag, or a tag that the page's end cuts off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^"'>]++|"[^"]*"|'[^']*')*+)>
    |<[/!?]?[a-z?!][^>]*(?:>|\Z)
    |</>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that hold text of the article they are in, and not what a template puts there.
STATED = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
#: What tells pages of different content apart.
PAGE = ["host", "is_article", "digest"]
#: Elements that never hold the article's text; a header does within the article.
FURNITURE = frozenset("head nav footer aside form menu dialog button select header".split())
#: Words in a class, id or role that mark an element as furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that mark an article as something beside the main one.
ASIDE_WORDS = frozenset("comment comments related teaser promo sponsored".split())
#: Pages that share this much of the longer one's text are near copies, and say nothing about
#: what surrounds the article.
COPIED = 0.9
#: Different pages that are kept for comparison with the next ones.
REMEMBERED = 8
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _names(rest: str) -> set[str]:
    """The words in the class, id and role of a tag."""
    return set(re.split(r"[^a-z]+", " ".join(" ".join(m) for m in NAMED.findall(rest)).lower()))


def _is_aside(name: str, rest: str) -> bool:
    """Whether a further article of a page is a comment or a teaser."""
    return name == "article" and bool(rest) and not ASIDE_WORDS.isdisjoint(_names(rest))


def _is_furniture(name: str, rest: str, inside: bool) -> bool:
    if name in FURNITURE:
        return not (name == "header" and inside)
    if not rest or name in ARTICLE or name in ("body", "html"):
        return False
    return not FURNITURE_WORDS.isdisjoint(_names(rest))


def _ends(tags: list[tuple]) -> dict[int, int]:
    """For each opening tag that is closed, the number of the tag that closes it."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for k, (_, _, name, is_end, _) in enumerate(tags):
        if not is_end:
            opened.setdefault(name, []).append(k)
        elif opened.get(name):
            ends[opened[name].pop()] = k
    return ends


def lines(page: str) -> tuple[list[str], bool]:
    """The lines of a page outside its furniture, and whether they are those of an article."""
    found, _, has_article = stated_lines(page)
    return found, has_article


def stated_lines(page: str) -> tuple[list[str], list[bool], bool]:
    """As :func:`lines`, and for each line whether it is in an article's element of text.

    Furniture is left out up to its end, with all articles in it, such as teasers and comments.
    Where it is never closed, it ends at the next article.
    """
    tags = [(m.start(), m.end(), (m["name"] or "").lower(), bool(m["end"]), m["rest"]) for m in MARKUP.finditer(page)]
    ends = _ends(tags)
    all_parts: list[str] = []
    own_parts: list[str] = []
    stated = [False]  # for each line, of both
    inside, at, k = 0, 0, 0
    skipping = has_article = False
    while k < len(tags):
        begin, end, name, is_end, rest = tags[k]
        if begin > at and not skipping:
            all_parts.append(page[at:begin])
            if inside:
                own_parts.append(page[at:begin])
        at = end
        in_text = stated[-1]
        if name and skipping and name in ARTICLE and not is_end:
            skipping = False
        if name and not skipping:
            if is_end:
                inside = max(0, inside - (name in ARTICLE))
                in_text = False
            elif name not in EMPTY and (_is_furniture(name, rest, inside > 0) or has_article and _is_aside(name, rest)):
                if k in ends:
                    k = ends[k]
                    at = tags[k][1]
                else:
                    skipping = True
            elif name in ARTICLE:
                inside += 1
                has_article = True
                in_text = False
            elif name not in EMPTY:
                in_text = inside > 0 and name in STATED
            if name not in INLINE:
                all_parts.append("\0")
                own_parts.append("\0")
                stated.append(in_text)
        k += 1
    if not skipping and at < len(page):
        all_parts.append(page[at:])
        if inside:
            own_parts.append(page[at:])
    chosen = own_parts if has_article else all_parts
    found = [" ".join(html.unescape(line).split()) for line in "".join(chosen).split("\0")]
    return [line for line in found if line], [known for line, known in zip(found, stated) if line], has_article


def _common_lengths(one: list, two: list) -> np.ndarray:
    """How many lines ``one`` has in common, in order, with each beginning of ``two``.

    All places of ``two`` are handled at once, as the bits of one integer: a bit is cleared where the
    number goes up.  So the time hardly depends on how often lines repeat.
    """
    where: dict = {}
    for place, line in enumerate(two):
        where[line] = where.get(line, 0) | 1 << place
    full = (1 << len(two)) - 1
    level = full
    for line in one:
        hit = level & where.get(line, 0)
        level = (level + hit | level - hit) & full
    bits = np.frombuffer(level.to_bytes(len(two) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(1 - np.unpackbits(bits, count=len(two), bitorder="little").astype(np.int64))])


def common_lines(one: list, two: list) -> set[int]:
    """The places in ``one`` of a longest common subsequence with ``two``."""
    both = set(one) & set(two)
    places = [k for k, line in enumerate(one) if line in both]
    found: set[int] = set()
    parts = [(0, [one[k] for k in places], [line for line in two if line in both])]
    while parts:
        first, one, two = parts.pop()
        same = 0
        while same < min(len(one), len(two)) and one[same] == two[same]:
            same += 1
        found.update(range(first, first + same))
        first, one, two = first + same, one[same:], two[same:]
        if len(one) == 1 and one[0] in two:
            found.add(first)
        if len(one) < 2 or not two:
            continue
        half = len(one) // 2
        split = int((_common_lengths(one[:half], two) + _common_lengths(one[half:][::-1], two[::-1])[::-1]).argmax())
        parts += [(first, one[:half], two[:split]), (first + half, one[half:], two[split:])]
    return {places[k] for k in found}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.list_(pa.string()), pa.list_(pa.bool_()), pa.bool_())
    for batch in batches:
        for piece in T.pieces(batch, "html"):
            found = [stated_lines((page or "").replace("\0", " ")) for page in piece.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column(c) for c in ("page_id", "url", "host", "path")]
                + [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)],
                names=["page_id", "url", "host", "path", "lines", "stated", "is_article"],
            )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by host, kind and path; each is compared with the last one before it that is
    not a near copy.  ``closeness`` is the length of path that the two share, or -1 without one, and
    ``stays`` tells which lines are left, null if all are."""
    seen: list[dict] = []  # the newest first, and the newest only of near copies in a row
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256)
            stays, closeness = [], []
            for here in rows.select(["host", "is_article", "path", "keys", "sizes", "stated"]).to_pylist():
                if seen and (seen[0]["host"], seen[0]["is_article"]) != (here["host"], here["is_article"]):
                    seen = []
                here["size"] = sum(here["sizes"])
                if not here["size"]:
                    stays.append(None)
                    closeness.append(-1)
                    continue
                partner, shared = None, set()
                for other in seen:
                    both = common_lines(here["keys"], other["keys"])
                    if sum(here["sizes"][k] for k in both) < COPIED * max(here["size"], other["size"]):
                        partner, shared = other, both
                        break
                left = [stated or k not in shared for k, stated in enumerate(here["stated"])]
                stays.append(None if all(left) else left)
                closeness.append(len(os.path.commonprefix([partner["path"], here["path"]])) if partner else -1)
                is_copy = bool(seen) and seen[0] is not partner
                seen = [here, *seen[is_copy:]][:REMEMBERED]
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in PAGE] + [pa.array(closeness, pa.int32()), pa.array(stays, pa.list_(pa.bool_()))],
                names=[*PAGE, "closeness", "stays"],
            )


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without anything around it.

    ``pages`` needs ``page_id`` (integer), ``url`` and ``html``; other columns are ignored.
    Returns one row per row: ``page_id``, ``url``, ``text`` and ``n_chars``.  Character
    references are decoded, white space within a line is one blank, and lines are joined by one
    blank.  Missing and empty pages have an empty text.  Pages with an article element are compared
    with one another, and so are those without; a page keeps all its lines if its host has no other
    page of its kind but copies and near copies of it.
    """
    found = stored(
        pages.select(
            F.col("page_id").cast("long").alias("page_id"), "url", host_of("url").alias("host"),
            path_of("url").alias("path"), "html",
        ).mapInArrow(
            _read,
            "page_id long, url string, host string, path string, lines array<string>, stated array<boolean>, is_article boolean",
        ),
        "page-lines",
    )
    # The comparison moves a hash and a length for each line, not the texts.
    content = F.concat_ws("\n", F.array_join("lines", "\n"), F.col("stated").cast("string"))
    found = found.withColumn("digest", F.unhex(F.sha2(content, 256)))
    keys, sizes = F.transform("lines", lambda x: F.xxhash64(x)), F.transform("lines", lambda x: F.length(x))
    distinct = (
        found.select(*PAGE, "path", F.struct(keys.alias("keys"), sizes.alias("sizes"), "stated").alias("page"))
        .groupBy(*PAGE)
        .agg(F.min("path").alias("path"), F.first("page").alias("page"))
        .select(*PAGE, "path", "page.*")
    )
    order = ("host", "is_article", "path", "digest")
    distinct = distinct.repartitionByRange(*order)
    compared = [
        distinct.sortWithinPartitions(*(F.col(c).asc() if forward else F.col(c).desc() for c in order))
        .mapInArrow(_compared, "host string, is_article boolean, digest binary, closeness int, stays array<boolean>")
        .withColumn("forward", F.lit(forward))
        for forward in (True, False)
    ]
    nearest = compared[0].unionByName(compared[1]).groupBy(*PAGE)
    nearest = nearest.agg(F.max_by("stays", F.struct("closeness", "forward")).alias("stays")).where("stays is not null")
    joined = found.join(sent_if_small(stored(nearest, "page-templates")), PAGE, "left")
    left = F.filter("lines", lambda line, k: F.col("stays").isNull() | F.get("stays", k))
    return joined.select("page_id", "url", F.array_join(left, " ").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
