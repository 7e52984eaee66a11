"""License statements in texts, found by ordered signature rules.

A rule is a regular expression over the words of a text, with a label, a priority and a
keyword.  Most rules come from combining a license name with a way of stating it.  Keywords are
looked up first, all at once, and a rule's expression runs only on texts that hold its keyword.

Where findings overlap, the one of higher priority stays, then the longer one; a finding that
lies inside a kept one, or crosses one, is dropped.  Findings of the plain phrases always stay,
and so does a longer finding around one that names another license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text as T

#: All ASCII signs but digits and letters.
SEPARATORS = T.table_of((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
BLANKS = bytes(b + 32 if 65 <= b <= 90 else 0x20 if SEPARATORS[b] else b for b in range(256))

#: Phrases that always count, word for word.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword, and names as expressions over lower-case words with one blank between them.
NAMES = [
    ("mit", "mit", r"mit(?: x11)? licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("apache-2", "apache", r"apache(?: software)? licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("apache-2", "apache", r"apache (?:v(?:ersion)? ?)?2(?: 0)? licen[sc]e"),
    ("apache-1", "apache", r"apache(?: software)? licen[sc]e(?: v(?:ersion)?)? ?1(?: [01])?"),
    ("bsd-2", "bsd", r"(?:simplified|2 clause|freebsd) bsd licen[sc]e"),
    ("bsd-2", "bsd", r"bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3", "bsd", r"(?:modified|revised|new|3 clause) bsd licen[sc]e"),
    ("bsd-3", "bsd", r"bsd 3 clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost-1", "boost", r"boost software licen[sc]e(?: version 1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("gpl-2", "gnu", r"gnu general public licen[sc]e(?: v(?:ersion)?)? ?2"),
    ("gpl-3", "gnu", r"gnu general public licen[sc]e(?: v(?:ersion)?)? ?3"),
    ("gpl", "gnu", r"gnu general public licen[sc]e"),
    ("gpl-2", "gnu", r"version 2(?: 0)? of the gnu general public licen[sc]e"),
    ("gpl-3", "gnu", r"version 3(?: 0)? of the gnu general public licen[sc]e"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl (?:v(?:ersion)? ?)?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl (?:v(?:ersion)? ?)?3(?: 0)?"),
    ("gpl-2", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3", "gplv3", r"(?:gnu )?gplv3"),
    ("lgpl-2", "gnu", r"gnu (?:lesser|library) general public licen[sc]e(?: v(?:ersion)?)? ?2(?: [01])?"),
    ("lgpl-3", "gnu", r"gnu lesser general public licen[sc]e(?: v(?:ersion)?)? ?3"),
    ("lgpl", "gnu", r"gnu (?:lesser|library) general public licen[sc]e"),
    ("agpl-3", "affero", r"gnu affero general public licen[sc]e(?: (?:v(?:ersion)? ?)?3)?"),
    ("gfdl", "gnu", r"gnu free documentation licen[sc]e"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("mpl-1", "mozilla", r"mozilla public licen[sc]e(?: v(?:ersion)?)? ?1(?: [01])?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e(?: v(?:ersion)?)? ?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("cddl", "cddl", r"cddl(?: (?:version )?1 [01])?"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("artistic-2", "artistic", r"artistic licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("psf", "python", r"python software foundation licen[sc]e"),
    ("ofl", "sil", r"sil open font licen[sc]e"),
    ("odbl", "odbl", r"odbl"),
    ("odbl", "open", r"open(?: data commons open)? database licen[sc]e"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cc-by", "commons", r"creative commons attribution"),
    ("public-domain", "domain", r"public domain"),
]

#: Label and SPDX identifiers, in the same form.
IDENTIFIERS = [
    ("mit", r"mit"),
    ("apache-2", r"apache 2 0"),
    ("apache-1", r"apache 1 [01]"),
    ("bsd-2", r"bsd 2 clause"),
    ("bsd-3", r"bsd 3 clause"),
    ("bsd", r"(?:0bsd|bsd 4 clause)"),
    ("isc", r"isc"),
    ("zlib", r"zlib"),
    ("boost-1", r"bsl 1 0"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl"),
    ("gpl", r"gpl 1 0(?: only| or later)?"),
    ("gpl-2", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3", r"gpl 3 0(?: only| or later)?"),
    ("lgpl-2", r"lgpl 2 [01](?: only| or later)?"),
    ("lgpl-3", r"lgpl 3 0(?: only| or later)?"),
    ("agpl-3", r"agpl 3 0(?: only| or later)?"),
    ("gfdl", r"gfdl 1 [1-3](?: only| or later)?"),
    ("mpl-1", r"mpl 1 [01]"),
    ("mpl-2", r"mpl 2 0"),
    ("epl-1", r"epl 1 0"),
    ("epl-2", r"epl 2 0"),
    ("cddl", r"cddl 1 [01]"),
    ("eupl", r"eupl 1 [0-2]"),
    ("artistic", r"artistic 1 0"),
    ("artistic-2", r"artistic 2 0"),
    ("psf", r"(?:psf|python) 2 0"),
    ("ofl", r"ofl 1 [01]"),
    ("odbl", r"odbl 1 0"),
    ("cc0", r"cc0 1 0"),
    ("cc-by-nc-nd", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nd", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", r"cc by sa [1-4] [05]"),
    ("cc-by", r"cc by [1-4] [05]"),
]
#: What comes before an identifier: the tag, and other licenses that it is combined with.
TAG = (
    r"spdx license identifier (?:(?:" + "|".join(words for _, words in IDENTIFIERS) + ")"
    r"(?: with (?:linux syscall note|[a-z0-9]+ exception(?: [0-9] [0-9])?))? (?:or|and) )*"
)

#: Priority, weight, and how a license is stated around its name.
STATEMENTS = [
    (50, 1.0, r"(?:re)?(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{}"),
    (40, 0.9, r"(?:under|subject to|governed by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}"),
    (30, 0.7, r"(?:copy of|see|read) the {}"),
    (10, 0.5, r"{}"),
]

#: Statements that name no license: label, keyword, weight, expression.
NOTICES = [
    ("all-rights-reserved", "reserved", 0.6, r"all rights reserved"),
    ("proprietary", "proprietary", 0.6, r"proprietary and confidential"),
    ("permission-notice", "hereby", 0.8, r"permission is hereby granted free of charge"),
    ("no-warranty", "warranty", 0.3, r"without warranty of any kind"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    weight: float
    pattern: re.Pattern
    base: bool = False


def _rule(label: str, keyword: str, priority: int, weight: float, words: str, base: bool = False) -> Rule:
    return Rule(label, keyword, priority, weight, re.compile(rf"(?<![^ ]){words}(?![^ ])"), base)


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, the highest priority first."""
    found = [_rule(label, phrase.split()[-2], 100, 1.0, phrase, True) for phrase, label in PHRASES.items()]
    for priority, weight, statement in STATEMENTS:
        found += [_rule(label, key, priority, weight, statement.format(name)) for label, key, name in NAMES]
    found += [_rule(label, "spdx", 60, 1.0, f"{TAG}(?P<name>{words})") for label, words in IDENTIFIERS]
    found += [_rule(label, key, 20, weight, words) for label, key, weight, words in NOTICES]
    return tuple(sorted(found, key=lambda r: -r.priority))


@cache
def _keywords() -> tuple[np.ndarray, list[str]]:
    words = sorted({r.keyword for r in rules()})
    data, starts = T.utf8(pa.array(words))
    hashes = T.words(data, starts, SEPARATORS).hashes
    order = np.argsort(hashes)
    return hashes[order], [words[k] for k in order]


def findings(words: str, keywords: set[str]) -> list[tuple[Rule, int, int]]:
    """What the rules find in ``words``, lower case with single blanks, and where, after
    overlaps are resolved."""
    found = [
        (rule, *match.span(match.lastgroup or 0))
        for rule in rules()
        if rule.keyword in keywords
        for match in rule.pattern.finditer(words)
    ]
    found.sort(key=lambda f: (-f[0].priority, f[1] - f[2], f[1]))
    kept: list[tuple[Rule, int, int]] = []
    taken = np.zeros(len(words) + 2 if len(found) > 1 else 0, np.int8)  # from one place before the text
    phrases = {label: k for k, label in enumerate(PHRASES.values(), 2)}
    for rule, start, end in found:
        inside = taken[start + 1 : end + 1]
        free = not inside.any() or not (
            taken[start : start + 1].any() or taken[end + 1 : end + 2].any() or np.isin(inside, [1, phrases.get(rule.label, 1)]).any()
        )
        if rule.base or free:
            kept.append((rule, start, end))
            taken[start + 1 : end + 1] = phrases[rule.label] if rule.base else 1
    return kept


SCHEMA = "doc_id long, n_words long, findings array<struct<label:string,base:boolean,weight:double,first:long,last:long>>"
FOUND = pa.list_(
    pa.struct([("label", pa.string()), ("base", pa.bool_()), ("weight", pa.float64()), ("first", pa.int64()), ("last", pa.int64())])
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, names = _keywords()
    for batch in batches:
        for piece in T.pieces(batch, "text"):
            data, starts = T.utf8(piece.column("text"))
            found = T.words(T.lowered(data), starts, SEPARATORS)
            at = np.minimum(np.searchsorted(keys, found.hashes), len(keys) - 1)
            hits = np.flatnonzero(keys[at] == found.hashes)
            text = np.searchsorted(found.first, hits, side="right") - 1
            keywords: dict[int, set[str]] = {}
            for row, key in set(zip(text.tolist(), at[hits].tolist())):
                keywords.setdefault(row, set()).add(names[key])
            rows: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for row, held in keywords.items():
                words = b" ".join(data[starts[row] : starts[row + 1]].tobytes().translate(BLANKS).split(b" "))
                words = re.sub(" +", " ", words.decode("utf-8", "replace")).strip(" ")
                got = findings(words, held)
                if got:
                    blanks = np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == 32)
                    for rule, start, end in got:
                        first, last = (int(np.searchsorted(blanks, p)) for p in (start, end - 1))
                        rows[row].append({"label": rule.label, "base": rule.base, "weight": rule.weight, "first": first, "last": last})
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(np.diff(found.first)), pa.array(rows, FOUND)],
                names=["doc_id", "n_words", "findings"],
            )


def license_findings(documents: DataFrame) -> DataFrame:
    """Every license statement of every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    row: ``doc_id``, ``n_words`` and ``findings``, each with its ``label``, whether it is one of
    the plain phrases (``base``), its ``weight`` (0 to 1) and its ``first`` and ``last`` word,
    counted from 0.  Missing, empty and wordless texts have no words and no findings.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, SCHEMA)


def license_labels(documents: DataFrame) -> DataFrame:
    """One line per document: counts, places and labels of ``license_findings``.

    ``n_base``, ``first_word`` and ``last_word`` are the number of plain phrases and their first
    and last start; ``base_labels`` and ``labels`` are sorted and joined by commas, empty if
    there are none; ``score`` is the weight of the clearest finding.
    """
    base = F.filter("findings", lambda f: f["base"])
    starts = F.transform(base, lambda f: f["first"])

    def joined(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return license_findings(documents).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["weight"])), F.lit(0.0)).alias("score"),
    )
