"""Byte-level BPE encoding and decoding through a table of distinct words.

The merges of a word depend on nothing outside it, so a word needs encoding only once.

1. Tasks split texts into words and number the distinct words of each block of documents,
   the most frequent first.  A document then is a list of those numbers.
2. The distinct words are dealt out by hash, so that all blocks' copies of a word meet in one
   task, which encodes it once.
3. The ids go back to the blocks that asked, and are joined to each document's list by
   position.  Decoding joins every id to its piece of text and puts the pieces together.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import text as T
from ledgerline.llm.tables import return_memory

#: Bytes of text whose words are numbered together.
BLOCK_BYTES = 8 << 20
SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
#: Endings that are words of their own when the apostrophe starts a word.
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")


class Splitter:
    """Splits texts as the tokenizer does before it merges: runs of letters, digits or other
    signs, each with one space before it, and runs of white space."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        step = config["pre_tokenizer"] or {}
        plain = step.get("type") == "ByteLevel" and step.get("use_regex", True) and not step.get("add_prefix_space")
        options = ("lstrip", "rstrip", "single_word", "normalized")
        if not plain or config["normalizer"] or any(t[o] for t in config["added_tokens"] for o in options):
            raise ValueError("only byte-level tokenizers that leave the text as it is can be used")
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.special = [t["content"] for t in config["added_tokens"]]
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def _kind(self, sign: str) -> int:
        for kind, neighbour in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self.split(neighbour + sign)) == 1:
                return kind
        return SPACE

    def _classes(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            for point in np.unique(points[kinds == UNKNOWN]):
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        return kinds

    def starts(self, joined: str, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where words start in the texts that begin at ``first``."""
        size = len(points)
        edge = np.zeros(size + 1, bool)  # no word crosses these places
        edge[first] = True
        inner = []
        for token in self.special:
            at = joined.find(token)
            while at >= 0:
                if not edge[at + 1 : at + len(token)].any():
                    inner.append((at, at + len(token)))
                at = joined.find(token, at + len(token) if inner and inner[-1][0] == at else at + 1)
        for begin, end in inner:
            edge[begin] = edge[end] = True
        kind = self._classes(points)
        space = kind == SPACE
        before = np.concatenate([[UNKNOWN], kind[:-1]])
        after_blank = np.concatenate([[False], points[:-1] == 32]) & ~edge[:-1]
        begins = edge[:-1] | ((kind != before) & ~after_blank)
        # The last white space before a word is split off its run.
        followed = np.concatenate([~space[1:], [False]]) & ~edge[1:]
        begins |= space & followed
        for at in np.flatnonzero((points == 39) & begins):
            room = int(np.searchsorted(first, at, side="right"))
            ending = joined[at + 1 : min(at + 3, int(first[room]))]
            length = 2 if ending[:1] in SHORT_ENDINGS else 3 if ending in LONG_ENDINGS else 0
            if length and not edge[at + 1 : at + length].any():
                begins[at + 1 : at + length] = False
                if at + length < size:
                    begins[at + length] = True
        for begin, end in inner:
            begins[begin + 1 : end] = False
        return np.flatnonzero(begins)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, compressed byte by byte: most high bytes are zero."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


@cache
def _splitter(definition: str) -> Splitter:
    splitter = Splitter(definition)
    return_memory()  # what reading the vocabulary took
    return splitter


def _numbered(definition: str, shards: int):
    """Per block: one row for each document, and one for the distinct words of each shard."""
    schema = pa.schema(
        [("block", pa.int64()), ("doc_id", pa.int64()), ("places", pa.binary())]
        + [("shard", pa.int32()), ("numbers", pa.binary()), ("lengths", pa.binary()), ("words", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter(definition)
        for batch in batches:
            for block in T.pieces(batch, "text", BLOCK_BYTES):
                # Distinct words are found in each piece first: only those of all pieces are sorted together.
                hashes, texts, begins, ends, places, repeats, counts = [], [], [], [], [], [], []
                digest = hashlib.sha256()
                for piece in T.pieces(block, "text"):
                    data, first = T.utf8(piece.column("text"))
                    points, first = T.code_points(data, first)
                    joined = data.tobytes().decode("utf-8", "replace")
                    begin = splitter.starts(joined, points, first) if len(points) else np.empty(0, np.int64)
                    end = np.append(begin[1:], len(points))[: len(begin)]
                    found = T.span_hashes(points.astype(np.uint64) + np.uint64(1), begin, end)
                    digest.update(found)
                    own, sample, place, count = np.unique(
                        found, return_index=True, return_inverse=True, return_counts=True
                    )
                    hashes.append(own)
                    texts.append(data)
                    begins.append(begin[sample])
                    ends.append(end[sample])
                    places.append(place.astype(np.uint32))
                    repeats.append(count)
                    counts.append(np.diff(np.searchsorted(begin, first)))
                values, sample, merged = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                count = np.bincount(merged, np.concatenate(repeats), len(values))
                number = np.empty(len(values), np.uint32)
                number[np.argsort(-count, kind="stable")] = np.arange(len(values), dtype=np.uint32)
                base = np.concatenate([[0], np.cumsum([len(h) for h in hashes])])
                merged = number[merged]
                place = np.concatenate([merged[b:][own] for b, own in zip(base, places)])
                shard = (values % np.uint64(shards)).astype(np.int32)
                order = np.lexsort((number, shard))
                chosen = sample[order]
                by_piece = np.argsort(chosen)
                parts = np.split(by_piece, np.searchsorted(chosen[by_piece], base[1:-1]))
                words = [""] * len(chosen)
                for data, begin, end, start, part in zip(texts, begins, ends, base, parts):
                    joined = data.tobytes().decode("utf-8", "replace")
                    inside = chosen[part] - start
                    for at, a, b in zip(part.tolist(), begin[inside].tolist(), end[inside].tolist()):
                        words[at] = joined[a:b]
                edges = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
                ids = block.column("doc_id").cast(pa.int64())
                digest.update(repr(ids.to_pylist()).encode())
                name = int.from_bytes(digest.digest()[:8], "little", signed=True)
                places = [_packed(place[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                rows = len(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * rows, pa.int64()), ids, pa.array(places, pa.binary())]
                    + [pa.nulls(rows, f.type) for f in list(schema)[3:]],
                    schema=schema,
                )
                used, starts = np.unique(shard[order], return_index=True)
                edges = [*starts.tolist(), len(words)]
                shares = list(zip(edges[:-1], edges[1:]))
                columns = [
                    [_packed(number[order[a:b]]) for a, b in shares],
                    [_packed(np.array([len(w) for w in words[a:b]])) for a, b in shares],
                    [zlib.compress("".join(words[a:b]).encode()) for a, b in shares],
                ]
                rows = len(used)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary())]
                    + [pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                    schema=schema,
                )
        return_memory()

    return run, "block long, doc_id long, places binary, shard int, numbers binary, lengths binary, words binary"


def _words_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pc.is_valid(batch.column("shard"))).select(
            ["block", "shard", "numbers", "lengths", "words"]
        )


@cache
def _tokenizer(definition: str) -> Tokenizer:
    """One for each worker, on one thread: Spark runs as many tasks as there are cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def _encoded(definition: str):
    """The ids of each row's words; rows arrive shard by shard, and no word is encoded twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        known: dict[str, bytes] = {}
        current = None
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.column("shard")[row].as_py()
                if shard != current:
                    current, known = shard, {}
                text = zlib.decompress(batch.column("words")[row].as_py()).decode()
                ends = np.cumsum(_unpacked(batch.column("lengths")[row].as_py()), dtype=np.int64).tolist()
                words = [text[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                new = [w for w in words if w not in known]
                for word, got in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    known[word] = np.array(got.ids, "<u4").tobytes()
                ids = [known[w] for w in words]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": batch.column("block").slice(row, 1),
                        "numbers": batch.column("numbers").slice(row, 1),
                        "lengths": pa.array([_packed(np.array([len(i) // 4 for i in ids]))], pa.binary()),
                        "ids": pa.array([_packed(np.frombuffer(b"".join(ids), "<u4"))], pa.binary()),
                    }
                )
        return_memory()

    return run, "block long, numbers binary, lengths binary, ids binary"


@cache
def _piece_bytes(definition: str) -> dict[int, bytes]:
    """The text of every id, as bytes: the vocabulary writes each byte as a printable sign."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    config = json.loads(definition)
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in config["model"]["vocab"].items()}
    return pieces | {t["id"]: t["content"].encode() for t in config["added_tokens"]}


def _joined(definition: str, digests: bool):
    """Ids and decoded text of each document of a block, or their digests."""

    def run(documents: pa.Table, words: pa.Table) -> pa.Table:
        piece = _piece_bytes(definition)
        numbered: dict[int, bytes] = {}
        for row in words.select(["numbers", "lengths", "ids"]).to_pylist():
            ends = 4 * np.cumsum(_unpacked(row["lengths"]), dtype=np.int64)
            flat = _unpacked(row["ids"]).tobytes()
            own = [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            numbered.update(zip(_unpacked(row["numbers"]).tolist(), own))
        ids = [numbered[n] for n in range(len(numbered))]
        documents = documents.filter(pc.is_valid(documents["places"]))
        texts = [b"".join([piece[i] for i in memoryview(word).cast("I")]) for word in ids]
        tokens, decoded = [], []
        for packed in documents["places"].to_pylist():
            places = _unpacked(packed).tolist()
            own = b"".join([ids[p] for p in places])
            text = b"".join([texts[p] for p in places]).decode("utf-8", "replace")
            tokens.append((len(own) // 4, hashlib.sha256(own).hexdigest()) if digests else np.frombuffer(own, "<i4"))
            decoded.append(hashlib.sha256(text.encode()).hexdigest() if digests else text)
        columns = {"doc_id": documents["doc_id"]}
        if digests:
            columns["n_tokens"] = pa.array([count for count, _ in tokens], pa.int64())
            columns["ids_sha256"] = pa.array([digest for _, digest in tokens], pa.string())
            return pa.table(columns | {"decoded_sha256": pa.array(decoded, pa.string())})
        ends = pa.array(np.cumsum([0] + [len(t) for t in tokens]), pa.int32())
        columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<i4"), *tokens]))
        return pa.table(columns | {"text": pa.array(decoded, pa.string())})

    if digests:
        return run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return run, "doc_id long, ids array<int>, text string"


def encode_and_decode(documents: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """Encode every text, and decode the ids again.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  The file is a
    byte-level BPE in the format of the tokenizers library, read where this function is
    called.  Returns one row per row: ``doc_id``, ``ids`` and the decoded ``text``.  A missing
    text counts as empty: no ids.  Special tokens that stand in a text are encoded as such, as
    the library does.

    With ``digests``, returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text in UTF-8)
    instead, to compare results without moving them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    spark = documents.sparkSession
    shards = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    run, schema = _numbered(definition, shards)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Both uses of the numbered words read this one exchange.
    numbered = source.mapInArrow(run, schema).repartition(shards, "block")
    run, schema = _encoded(definition)
    encoded = (
        numbered.mapInArrow(_words_only, "block long, shard int, numbers binary, lengths binary, words binary")
        .repartition(shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(run, schema)
    )
    run, schema = _joined(definition, digests)
    return numbered.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(run, schema)
