"""Removal of lines that many documents share.

Two Bloom filters of a fixed size are filled from all lines: one with the lines seen once, the
other with those seen again.  A line that the second filter does not know is certainly unique and
stays where it is.  Only the others are shuffled, as 16-byte digests, to count exactly in how many
documents they stand and to choose the one that keeps them.  On a corpus too large for the filters
more unique lines are shuffled along; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.operators.joins import hot_key_join

#: Places in each filter; a power of two.  The second filter is sent to every task, as bits.
PLACES = 1 << 26
#: Places that are set for each line.
HASHES = 4
#: Filters are merged in pieces of so many bytes.
SEGMENT = 1 << 16
#: Tasks that fill filters, at most, so that merging them stays a small part of the work.
FILLERS = 4096
#: Digests to drop are sent to every task if they are at most so many, else documents are joined.
SENT = 2_000_000


def line_keys(text: str | None, least: int) -> list[bytes]:
    """The digest of every line of ``text``, empty for lines whose key is too short to judge.

    A line's key is the line without outer white space and with A to Z in lower case.
    """
    digests = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip().lower()
        long = len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least)
        digests.append(blake2b(key, digest_size=16).digest() if long else b"")
    return digests


def _held(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int, set[bytes]]]:
    """The row number and the distinct judged keys of each document."""
    for row, text in enumerate(batch.column("text")):
        yield row, set(line_keys(text.as_py(), least)) - {b""}


def _places(digests: list[bytes], places: int) -> np.ndarray:
    """One row of places in the filters for each digest."""
    return np.frombuffer(b"".join(digests), np.uint32).reshape(-1, HASHES) & np.uint32(places - 1)


def _packed(once: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    once, again = (np.packbits(x).reshape(-1, min(SEGMENT, len(x) // 8)) for x in (once, again))
    used = np.flatnonzero(once.any(1))
    return pa.RecordBatch.from_pydict(
        {
            "segment": pa.array(used, pa.int32()),
            "once": pa.array([once[k].tobytes() for k in used], pa.binary()),
            "again": pa.array([again[k].tobytes() for k in used], pa.binary()),
        }
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is set in two filters has been seen again."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for segment, *filters in zip(*(batch.column(c).to_pylist() for c in ("segment", "once", "again"))):
            once, again = (np.frombuffer(x, np.uint8) for x in filters)
            if segment in merged:
                before = merged[segment]
                before[1] |= again | (before[0] & once)
                before[0] |= once
            else:
                merged[segment] = [once.copy(), again.copy()]
    for segment, (_, again) in merged.items():
        yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "again": pa.array([again.tobytes()])})


def seen_again(documents: DataFrame, least: int, places: int) -> np.ndarray:
    """The second filter, as packed bits: the places set by the lines of two documents or more."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(places, bool), np.zeros(places, bool)
        for batch in batches:
            digests = [d for _, keys in _held(batch, least) for d in keys]
            if not digests:
                continue
            # A line that sets one place twice must not look like two lines.
            each = np.sort(_places(digests, places), axis=1)
            fresh = np.ones(each.shape, bool)
            fresh[:, 1:] = each[:, 1:] != each[:, :-1]
            place, count = np.unique(each[fresh], return_counts=True)
            again[place[(count > 1) | once[place]]] = True
            once[place] = True
        yield _packed(once, again)

    filters = documents.select("text").coalesce(FILLERS).mapInArrow(fill, "segment int, once binary, again binary")
    merged = filters.repartition("segment").mapInArrow(_merge, "segment int, again binary").collect()
    bits = np.zeros((-(-places // 8 // SEGMENT), min(SEGMENT, places // 8)), np.uint8)
    for row in merged:
        bits[row.segment] = np.frombuffer(row.again, np.uint8)
    return bits.ravel()


def suspects(documents: DataFrame, least: int, places: int = PLACES) -> DataFrame:
    """``doc_id`` and ``digest`` of every line that may stand in a second document."""
    sent = documents.sparkSession.sparkContext.broadcast(seen_again(documents, least, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(row, d) for row, keys in _held(batch, least) for d in keys]
            if not held:
                continue
            rows, digests = zip(*held)
            place = _places(digests, places)
            known = (sent.value[place >> np.uint32(3)] >> (7 - (place & np.uint32(7))).astype(np.uint8)) & 1
            kept = np.flatnonzero(known.all(1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([rows[k] for k in kept], pa.int64())),
                    pa.array([digests[k] for k in kept], pa.binary()),
                ],
                names=["doc_id", "digest"],
            )

    lines = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return lines.mapInArrow(run, "doc_id long, digest binary")


def _without(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("_drop").to_pylist()):
            text = text or ""
            parts = text.split("\n")
            lines.append(len(parts))
            if drop:
                gone = set(drop)
                parts = [p for p, d in zip(parts, line_keys(text, least)) if d not in gone]
                text = "\n".join(parts)
            dropped.append(lines[-1] - len(parts))
            texts.append(text)
        new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        names = [c for c in batch.schema.names if c not in (*new, "_drop")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new.values()], names=[*names, *new])


def drop_repeated_lines(
    documents: DataFrame, documents_at_least: int = 3, chars_at_least: int = 20, places: int = PLACES
) -> DataFrame:
    """``documents`` without the lines that many of them share.

    A line is judged by its key: the line without outer white space, with A to Z in lower case.
    Where a key of at least ``chars_at_least`` characters stands in ``documents_at_least``
    documents or more, only the document with the largest ``doc_id`` keeps its lines with that key.
    All other lines stay as they are, in order.

    ``documents`` needs ``doc_id`` (integer) and ``text`` and keeps its other columns.  ``text`` is
    replaced, and ``n_lines`` (before dropping) and ``n_dropped`` are added; columns of these names
    are replaced.  A missing or empty text is one empty line.  Every row counts as a document, also
    if its ``doc_id`` is repeated or missing; rows with the same ``doc_id`` keep or lose a line
    together, and a missing ``doc_id`` is smaller than all others.  ``places`` is the size of the
    filters, a power of two; it changes the work and never the result.
    """
    found = stored(suspects(documents, chars_at_least, places), "suspected-lines")
    repeated = (
        found.groupBy("digest")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= documents_at_least)
        .select("digest", "keeper")
    )
    gone = hot_key_join(found, repeated, "digest").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    drops = gone.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("digest").alias("_drop"))
    drops = stored(drops, "dropped-lines")
    if (drops.agg(F.sum(F.size("_drop"))).first()[0] or 0) <= SENT:
        drops = F.broadcast(drops)
    kept = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.select(*kept, "text").join(drops, F.col("doc_id").cast("long").eqNullSafe(F.col("_of")), "left")
    schema = documents.select(*kept, F.col("text").cast("string")).schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.drop("_of").mapInArrow(lambda batches: _without(batches, chars_at_least), schema)
