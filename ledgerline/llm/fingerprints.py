"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, the phrases into longer ones, and so on up to the whole
text.  Where to cut is decided by deterministic coin tossing: symbols get small labels from
the bits in which they differ from the symbol before, and a phrase starts where a label is
lower than both neighbours.  A cut depends on a few symbols around it only, so a passage gets
the same inner phrases wherever it stands.  Phrases are named by hashes of what they hold.

The fingerprint is a sketch of a text's phrase names; the share of equal entries in two
sketches estimates the share of phrases that the texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text as T

BINS = 128
#: Phrases below this level are a few characters long and occur in every text.
LOWEST_LEVEL = 2
LAST = 255


def _labels(names: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Labels below 6, different for neighbours; texts do not influence each other across a gap."""
    label = names
    for _ in range(4):
        differ = label.copy()
        differ[1:] ^= label[:-1]
        place = np.bitwise_count((differ & -differ) - differ.dtype.type(1))
        bit = (label >> place.astype(label.dtype)) & label.dtype.type(1)
        label = (2 * place + bit.astype(np.uint8)).astype(np.uint8)
        label[gaps] = LAST
    return label


def _merge_runs(names: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol for every run of equal ones, so that neighbours differ."""
    begins = np.ones(len(names), bool)
    begins[1:] = names[1:] != names[:-1]
    begins[gaps] = True
    begins[gaps[gaps + 1 < len(names)] + 1] = True
    if begins.all():
        return names, gaps
    at = np.flatnonzero(begins)
    length = np.diff(np.append(at, len(names)))
    merged = names[at].astype(np.uint64)
    long = length > 1
    merged[long] = T.mixed(merged[long] * np.uint64(T.BASE) + length[long].astype(np.uint64))
    return merged, np.searchsorted(at, gaps)


def phrases(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level, the names of all phrases and the number of the text of each.

    The last level has one phrase for each text that is not empty.
    """
    # Each text is led by a gap, a symbol that no phrase holds.
    names = np.frombuffer(("\0" + "\0".join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    gaps = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])[:-1]
    while True:
        names, gaps = _merge_runs(names, gaps)
        text = np.repeat(np.arange(len(gaps)), np.diff(np.append(gaps, len(names))))
        inner = np.ones(len(names), bool)
        inner[gaps] = False
        yield names[inner], text[inner]
        if len(names) <= 2 * len(gaps) and (np.diff(np.append(gaps, len(names))) <= 2).all():
            return
        label = _labels(names, gaps)
        begins = np.zeros(len(names), bool)
        begins[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:])
        begins[-1] = label[-1] < label[-2]
        for offset, value in ((2, False), (1, True), (0, True)):
            at = gaps + offset
            begins[at[at < len(names)]] = value
        begins[gaps] = True
        begin = np.flatnonzero(begins)
        names = T.span_hashes(names.astype(np.uint64), begin, np.append(begin[1:], len(names)))
        gaps = np.searchsorted(begin, gaps)
        names[gaps] = 0


def sketches(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` bytes for each text; 0 stands for a bin without phrases."""
    least = np.full(len(texts) * BINS, np.iinfo(np.uint64).max)
    last = None
    for level, (names, text) in enumerate(phrases(texts)):
        last = (names, text)
        if level >= LOWEST_LEVEL:
            value = T.mixed(names)
            np.minimum.at(least, text * BINS + (value % np.uint64(BINS)).astype(np.int64), value)
    names, text = last
    value = T.mixed(names)
    np.minimum.at(least, text * BINS + (value % np.uint64(BINS)).astype(np.int64), value)
    filled = least != np.iinfo(np.uint64).max
    return np.where(filled, 1 + (least >> np.uint64(20)) % np.uint64(255), 0).astype(np.uint8).reshape(-1, BINS)


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, row by row: 1 for equal sketches, also of empty texts."""
    used = ((one > 0) | (two > 0)).sum(1)
    equal = ((one == two) & (one > 0)).sum(1)
    share = (equal - used / 255) / np.maximum(used * (1 - 1 / 255), 1)
    return np.where((one == two).all(1), 1.0, np.clip(share, 0, 1))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; rows come sorted, guests after their group."""
    held: list[dict] = []
    for batch in batches:
        for piece in T.pieces(batch, "text"):
            rows = held + piece.to_pylist()
            held = rows[-1:]
            yield from _pairs(rows)


def _pairs(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    own = [k for k in range(len(rows) - 1) if not rows[k]["guest"] and rows[k]["part"] == rows[k + 1]["part"]]
    if not own:
        return
    texts = [r["text"] or "" for r in rows]
    edited = []
    for k in own:
        cut = len(texts[k]) // 3
        edited.append(texts[k][: len(texts[k]) - cut] + texts[k + 1][:cut])
    sketch, edited_sketch = sketches(texts), sketches(edited)
    after = sketch[[k + 1 for k in own]]
    sketch = sketch[own]
    yield pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([rows[k]["doc_id"] for k in own], pa.int64()),
            "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            "fingerprint": pa.array([s.tobytes().hex() for s in sketch]),
            "edited_fingerprint": pa.array([s.tobytes().hex() for s in edited_sketch]),
            "near_edited": pa.array(likeness(sketch, edited_sketch)),
            "near_next": pa.array(likeness(sketch, after)),
        }
    )


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare them with the next document.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  The next
    document is the one with the next smaller ``doc_id``; after the smallest comes the largest.
    The edited text has its last third replaced by the start of the next document.  Returns one
    row per row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness from 0 to 1).

    A missing text counts as empty.  Two empty texts are alike, an empty and another one are
    not.  Rows that repeat a ``doc_id`` follow each other in the order of their texts; rows
    without one come last.  In a table of one row, the row is its own next document.

    Documents are dealt into ranges of ``doc_id``.  The first document of each range also goes
    to the range before, as a guest, so that no range needs another one.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = documents.select(order.alias("order"))
    steps = [k / ranges for k in range(1, ranges)]
    limits = ids.agg(F.percentile_approx("order", steps, 10 * ranges)).first()[0]
    limits = sorted(set(limits or []))
    part = F.lit(0) if not limits else F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col("order")))
    heads = ids.groupBy(part.alias("part")).agg(F.max("order").alias("head")).orderBy(F.desc("part")).collect()
    following = [h["head"] for h in heads[1:] + heads[:1]]
    visits = F.create_map(*[F.lit(x) for h, head in zip(heads, following) for x in (head, h["part"])]) if heads else None
    own = F.struct(part.cast("int").alias("part"), F.lit(False).alias("guest"))
    places = F.array(own)
    if heads:
        guest = F.struct(visits[F.col("order")].cast("int").alias("part"), F.lit(True).alias("guest"))
        places = F.when(F.col("order").isin(following), F.array(own, guest)).otherwise(places)
    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", order.alias("order"))
        .select("doc_id", "text", "order", F.explode(places).alias("place"))
        .select("doc_id", "text", "order", "place.part", "place.guest")
        .repartition("part")
        .sortWithinPartitions("part", "guest", F.desc("order"), "text")
        .select("doc_id", "text", "part", "guest")
        .mapInArrow(
            _compared,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
