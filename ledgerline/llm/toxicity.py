"""Toxicity scores from subword embeddings.

Every word is a bag of pieces: its runs of three to five bytes, with its ends marked, and the
word itself.  Each piece has a small vector.  The vectors of a text are averaged and go through
a linear softmax; vectors and softmax are trained together.  A misspelt word that was never
seen still shares most of its pieces with the right one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text as T
from ledgerline.llm.tables import return_memory

BITS = 18
LENGTHS = (3, 4, 5)
DIMENSIONS = 4
#: Few words of a toxic text are toxic; this brings the averages to the size of 1.
SCALE = 100.0
RATE = 1.0
SPREAD = 1.0
CALM = 10.0
#: Labelled documents that the model is fitted on, half of each label where there are enough.
SAMPLE = 4000

SEPARATORS = T.table_of((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def subwords(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every piece, and the number of the text that it stands in."""
    data = T.lowered(data)
    found = T.words(data, starts, SEPARATORS)
    if not len(found.starts):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    # Words one after another, each led and followed by a blank.
    size = found.ends - found.starts + 2
    first = np.concatenate([[0], np.cumsum(size)])
    word = np.repeat(np.arange(len(size)), size)
    inside = np.arange(first[-1]) - first[word]
    place = np.clip(found.starts[word] + inside - 1, 0, len(data) - 1)
    blank = (inside == 0) | (inside == size[word] - 1)
    signs = np.where(blank, 32, data[place]).astype(np.uint32)
    buckets = [(found.hashes >> np.uint64(64 - BITS)).astype(np.uint32)]
    owners = [np.arange(len(size))]
    run = signs.copy()
    for length in range(2, max(LENGTHS) + 1):
        run = run[:-1] * np.uint32(0x01000193) + signs[length - 1 :]
        if length in LENGTHS:
            whole = inside[: len(run)] + length <= size[word[: len(run)]]
            buckets.append(((run[whole] ^ np.uint32(length)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
            owners.append(word[: len(run)][whole])
    text = np.repeat(np.arange(len(starts) - 1), np.diff(found.first))
    return np.concatenate(buckets), text[np.concatenate(owners)]


def _pieces_of(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct buckets of each text, their shares, and where those of each text start."""
    buckets, shares, sizes = [np.empty(0, np.int32)], [np.empty((0, 1), np.float32)], [[0]]
    for piece in (piece for batch in texts.to_batches() for piece in T.pieces(batch, "text")):
        bucket, text = subwords(*T.utf8(piece.column("text")))
        cell, count = np.unique((text << BITS) + bucket, return_counts=True)
        text = cell >> BITS
        buckets.append((cell & ((1 << BITS) - 1)).astype(np.int32))
        shares.append((SCALE * count / np.bincount(text, count)[text]).astype(np.float32)[:, None])
        sizes.append(np.bincount(text, minlength=piece.num_rows))
    return np.concatenate(buckets), np.concatenate(shares), np.cumsum(np.concatenate(sizes))


def train(texts: pa.Table, labels: np.ndarray, rounds: int = 12, seed: int = 5) -> tuple[np.ndarray, float]:
    """The weight of every bucket and the bias, in log odds of label 1 for an average.

    ``texts`` has the column ``text``.  Vectors and softmax are only ever used as their product, so that is what is returned.
    Steps shrink with the slopes that a piece has seen; ``CALM`` keeps those of rare pieces small.
    """
    if len(np.unique(labels)) < 2:
        return np.zeros(1 << BITS, np.float32), 0.0 if np.any(labels) else -np.inf
    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << BITS, DIMENSIONS), np.float32)  # a piece never seen says nothing
    softmax = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    softmax *= SPREAD / np.linalg.norm(softmax[:, 1] - softmax[:, 0])  # how fast vectors learn
    bias = np.zeros(2, np.float32)
    squares = np.full(1 << BITS, CALM, np.float32)
    softmax_squares = np.full(softmax.shape, 1e-6, np.float32)
    balance = len(labels) / (2 * np.bincount(labels, minlength=2))

    bucket, share, edges = _pieces_of(texts)
    filled = np.flatnonzero(np.diff(edges))
    weights, offset = np.zeros(1 << BITS, np.float32), 0.0
    for step in range(rounds):
        for some in np.array_split(rng.permutation(filled), max(1, len(filled) // 256)):
            sizes = edges[some + 1] - edges[some]
            begin = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(edges[some] - begin, sizes)
            average = np.add.reduceat(vectors[bucket[at]] * share[at], begin)
            logits = average @ softmax + bias
            error = _logistic(logits[:, 1] - logits[:, 0]) - labels[some]
            slope = (np.stack([-error, error], 1) * balance[labels[some]][:, None]).astype(np.float32)
            change = np.repeat(slope @ softmax.T, sizes, axis=0) * share[at]
            order = np.argsort(bucket[at], kind="stable")
            target, place = np.unique(bucket[at][order], return_index=True)
            change = np.add.reduceat(change[order], place)
            squares[target] += (change**2).mean(1)
            vectors[target] -= RATE * change / np.sqrt(squares[target])[:, None]
            change = average.T @ slope
            softmax_squares += change**2
            softmax -= RATE * change / np.sqrt(softmax_squares)
            bias -= 0.01 * slope.sum(0)
        if step >= rounds // 2:  # the average of the later rounds is steadier than the last one
            share_of_all = 1 / (rounds - rounds // 2)
            weights += vectors @ (softmax[:, 1] - softmax[:, 0]) * (SCALE * share_of_all)
            offset += float(bias[1] - bias[0]) * share_of_all
    return weights, offset


def _logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def scores(data: np.ndarray, starts: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    buckets, text = subwords(data, starts)
    total = np.bincount(text, weights[buckets], minlength=len(starts) - 1)
    count = np.bincount(text, minlength=len(starts) - 1)
    return np.where(count > 0, _logistic(total / np.maximum(count, 1) + bias), 0.0)


def score(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE, name: str = "score") -> DataFrame:
    """Add the column ``name``, from 0 to 1: how likely a text has label 1.

    ``documents`` needs ``doc_id`` and ``text`` and keeps its other columns; a column called
    ``name`` is replaced.  ``labelled`` has ``doc_id`` and ``label`` (0 or 1) of documents to
    learn from; at most ``sample`` of them are used, chosen by a hash of ``doc_id``.  Rows with
    a missing label are not used.  Scores depend on the text alone.  Missing and empty texts
    score as 0.  Without examples of both labels every text scores 0, or 1/2 if all are toxic.
    """
    usable = labelled.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    by_hash = F.xxhash64("doc_id")
    toxic, clean = (usable.where(F.col("label") == k).orderBy(by_hash, "doc_id").limit(sample // 2) for k in (1, 0))
    chosen = toxic.unionByName(clean)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(by_hash).toArrow()
    weights, bias = train(examples.select(["text"]), examples.column("label").to_numpy().astype(np.int64))
    del examples
    return_memory()
    model = documents.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))
    names = [c for c in documents.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in T.pieces(batch, "text"):
                found = scores(*T.utf8(piece.column("text")), *model.value)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found)], names=[*names, name])
        return_memory()

    schema = documents.select(*names).schema.add(name, "double")
    return documents.select(*names).mapInArrow(run, schema)
