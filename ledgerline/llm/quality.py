"""Text quality from the perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of characters, all kept apart.  Its counts
lie in tables that Spark deals out by n-gram, and they grow with the text:

1. Tasks count the n-grams of all documents; those that no trusted text has count zero.
2. From the longest n-grams to single characters, every order is counted from the one above it.
   Back up, each order's probabilities come from a join with those of the order below.
3. Texts are read where they lie, with a table of the most frequent n-grams, which has a fixed
   size.  All other n-grams of a text leave it and join the full table; texts do not move.

No text is judged by a model that has seen it: documents are dealt to two halves by their id, each
half has counts of its own, and a text is read with the counts of the other half.  So trusted and
other texts read alike, and quantiles of the trusted ones are fair limits for all.

Limits are quantiles of the trusted texts, one pair for each language.  The fewer texts a language
has, the more its limits follow those of all texts, taken as multiples of the typical perplexity of
their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.llm import text as T
from ledgerline.llm.tables import return_memory, sent_if_small, stored

ORDER = 5
HALVES = (0, 1)
#: A text counts as if it had so many more characters of typical perplexity; without this, texts
#: of a few words would often look odd by chance.
TYPICAL = 100
#: Trusted texts with which a language's own quantiles count half.
HALFWAY = 200
#: Bytes of text whose n-grams a task counts before it passes them on.  Counting takes some 50 times
#: as much memory.
BLOCK_BYTES = 3 << 19
#: At most so many n-grams are sent to every task; others are joined.
FREQUENT = 1 << 19


def _hashes(points: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A hash of the ``ORDER`` characters from each place on."""
    total = np.zeros(len(begin), np.uint64)
    for place, factor in enumerate(T.numbers(ORDER, seed=5) | np.uint64(1)):
        total += T.mixed((points[begin + place].astype(np.uint64) + np.uint64(1)) * factor)
    return total


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts, where the n-gram of each one begins, and the first of each text.

    Every text starts after line feeds, so that its first character has an n-gram too.
    """
    points, starts = T.code_points(*T.utf8(texts))
    lead = ORDER - 1
    begin = np.arange(len(points)) + lead * np.repeat(np.arange(len(texts)), np.diff(starts))
    padded = np.full(len(points) + lead * len(texts), ord("\n"), np.uint32)
    padded[begin + lead] = points
    return padded, begin, starts


def _strings(grams: np.ndarray) -> pa.Array:
    """Rows of ``ORDER`` characters as strings."""
    size = np.ones(grams.shape, np.int8)
    for least in (0x80, 0x800, 0x10000):
        size += grams >= least
    ends = np.zeros(len(grams) + 1, np.int32)
    np.cumsum(size.sum(1, dtype=np.int32), out=ends[1:])
    data = str(np.ascontiguousarray(grams, "<u4"), "utf-32-le").encode()
    return pa.StringArray.from_buffers(len(grams), pa.py_buffer(ends), pa.py_buffer(data))


def _counted(block: pa.RecordBatch) -> pa.RecordBatch:
    """The distinct n-grams of a block: how often they occur, and how often in each trusted half."""
    keys, grams, counts = [], [], []
    for piece in T.pieces(block, "text"):
        points, begin, starts = _windows(piece.column("text"))
        key, sample, place = np.unique(_hashes(points, begin), return_index=True, return_inverse=True)
        half = np.repeat(piece.column("counted").fill_null(-1).to_numpy(zero_copy_only=False), np.diff(starts))
        keys.append(key)
        grams.append(points[begin[sample][:, None] + np.arange(ORDER)])
        uses = [np.bincount(place[chosen], minlength=len(key)) for chosen in (half > -2, half == 0, half == 1)]
        counts.append(np.array(uses, np.int32))
    _, sample, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    del keys
    sums = [pa.array(np.bincount(place, weights=c).astype(np.int64)) for c in np.concatenate(counts, 1)]
    del counts, place
    grams = np.concatenate(grams)[sample]
    return pa.RecordBatch.from_arrays([_strings(grams), *sums], names=["gram", "uses", "n0", "n1"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.pieces(batch, "text", BLOCK_BYTES):
            yield _counted(block)
    return_memory()


def _probabilities(level: DataFrame, order: int, shorter: DataFrame | None, signs: int) -> DataFrame:
    """Add ``p0`` and ``p1`` to the counted n-grams of one order: how likely the last character is.

    ``shorter`` has them for the order below; below single characters all ``signs`` are alike.
    """
    of_counts = [F.count_if(F.col(f"n{h}") == k).alias(f"n{h}_{k}") for h in HALVES for k in (1, 2, 3, 4)]
    seen = level.agg(*of_counts).first()
    context = Window.partitionBy(F.substring("gram", 1, order - 1))
    if shorter is None:
        found = level.withColumns({f"q{h}": F.lit(1 / signs) for h in HALVES})
    else:
        below = shorter.select(F.col("gram").alias("end"), *(F.col(f"p{h}").alias(f"q{h}") for h in HALVES))
        found = level.withColumn("end", F.substring("gram", 2, order)).join(below, "end").drop("end")
    for h in HALVES:
        once, twice, thrice, more = (max(seen[f"n{h}_{k}"], 1) for k in (1, 2, 3, 4))
        base = once / (once + 2 * twice)
        cuts = [k - (k + 1) * base * b / a for k, a, b in ((1, once, twice), (2, twice, thrice), (3, thrice, more))]
        first, second, rest = (F.lit(min(max(0.05, cut), k)) for k, cut in enumerate(cuts, 1))
        n = F.col(f"n{h}")
        cut = F.when(n == 0, 0.0).when(n == 1, first).when(n == 2, second).otherwise(rest)
        total = F.sum(n).over(context)
        share = (n - cut + F.sum(cut).over(context) * F.col(f"q{h}")) / total
        found = found.withColumn(f"p{h}", F.when(total > 0, share).otherwise(F.col(f"q{h}")))
    return found.select("gram", *(c for c in level.columns if c == "uses"), *(f"p{h}" for h in HALVES))


def fit(documents: DataFrame) -> DataFrame:
    """The model, for every n-gram of ``text``: ``gram``, ``uses`` and its probabilities ``p0`` and ``p1``.

    ``counted`` is the half that a trusted text belongs to, and null for other texts.
    """
    sums = [F.sum(c).alias(c) for c in ("uses", "n0", "n1")]
    counted = documents.select("text", "counted").mapInArrow(_count, "gram string, uses long, n0 long, n1 long")
    levels = [stored(counted.groupBy("gram").agg(*sums), "grams")]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the characters that they are seen after
        kinds = [F.count_if(F.col(f"n{h}") > 0).alias(f"n{h}") for h in HALVES]
        levels.append(stored(levels[-1].groupBy(F.substring("gram", 2, order).alias("gram")).agg(*kinds), "grams"))
    signs, model = max(levels[-1].count(), 1), None
    for order, level in enumerate(reversed(levels), 1):
        model = _probabilities(level, order, model, signs)
    return stored(model, "model")


def _frequent(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent n-grams, and their log probabilities under both halves."""
    rank = F.floor(4 * F.log2("uses"))
    least = float("inf")
    room = FREQUENT
    for row in sorted(model.groupBy(rank.alias("rank")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["rank"]
    found = model.where(rank >= least).select("gram", "p0", "p1").toArrow()
    points = np.frombuffer("".join(found["gram"].to_pylist()).encode("utf-32-le"), np.uint32)
    keys = _hashes(points, np.arange(len(found)) * ORDER)
    order = np.argsort(keys)
    logs = np.log(np.stack([found[f"p{h}"].to_numpy() for h in HALVES]))[:, order]
    return keys[order], logs


def _reader(sent, keep_text: bool):
    """Add to each document a number of its own, the summed log probability of its frequent
    n-grams, how many characters it has, and its other n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in T.pieces(batch, "text"):
                points, begin, starts = _windows(piece.column("text"))
                wanted = _hashes(points, begin)
                place = np.searchsorted(keys, wanted)
                place[place == len(keys)] = 0
                known = keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)
                other = 1 - np.repeat(piece.column("half").to_numpy(), np.diff(starts))
                value = np.zeros(len(wanted))
                value[known] = logs[other[known], place[known]]
                total = np.concatenate([[0.0], np.cumsum(value)])
                rare = np.flatnonzero(~known)
                grams = _strings(points[begin[rare][:, None] + np.arange(ORDER)])
                ends = pa.array(np.searchsorted(rare, starts), pa.int32())
                added = {
                    "row": pa.array(np.arange(row, row + piece.num_rows)),
                    "log": pa.array(np.diff(total[starts])),
                    "size": pa.array(np.diff(starts)),
                    "rare": pa.ListArray.from_arrays(ends, grams),
                }
                row += piece.num_rows
                kept = {c: piece.column(c) for c in piece.schema.names if keep_text or c != "text"}
                yield pa.RecordBatch.from_pydict(kept | added)
        return_memory()

    return run


def perplexity(documents: DataFrame, trusted_ids: DataFrame, name: str, keep_text: bool = True) -> DataFrame:
    """Add ``name``, the perplexity of ``text``, and ``trusted`` in front of it, to ``documents``.

    The result is stored.  Texts without characters get the perplexity of typical text.
    """
    names = [c for c in documents.columns if c != "text"]
    ids = stored(trusted_ids.select(F.col("doc_id").alias("id")).where("id is not null").distinct(), "trusted-ids")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    # Other columns travel under numbers, so that no name of theirs clashes.
    source = documents.join(sent_if_small(ids), F.col("doc_id") == F.col("id"), "left").select(
        *(F.col(c).alias(f"c{k}") for k, c in enumerate(names)),
        F.col("id").isNotNull().alias("trusted"), half.alias("half"), "text",
    )
    model = fit(source.select("text", F.when(F.col("trusted"), F.col("half")).alias("counted")))
    sent = documents.sparkSession.sparkContext.broadcast(_frequent(model))
    return_memory()
    schema = (source if keep_text else source.drop("text")).select("*").schema
    schema = schema.add("row", "long").add("log", "double").add("size", "long").add("rare", ArrayType(StringType()))
    read = stored(source.mapInArrow(_reader(sent, keep_text), schema), "read")
    # Rows got their numbers in the stored table, so they stay the same however often it is read.
    rare = read.select("row", "half", F.explode("rare").alias("gram")).join(model, "gram")
    rest = rare.groupBy("row").agg(F.sum(F.log(F.when(F.col("half") == 0, F.col("p1")).otherwise(F.col("p0")))).alias("rest"))
    rest = sent_if_small(stored(rest, "rare-grams"))
    read = read.drop("rare").join(rest, "row", "left").withColumn("log", F.col("log") + F.coalesce("rest", F.lit(0.0)))
    usual = read.where("trusted").agg(F.sum("log") / F.sum("size")).first()[0] or 0.0
    value = F.exp(-(F.col("log") + TYPICAL * usual) / (F.col("size") + TYPICAL))
    columns = {c: F.col(f"c{k}") for k, c in enumerate(names)} | ({"text": F.col("text")} if keep_text else {})
    return read.select(
        *(columns[c].alias(c) for c in documents.columns if c in columns), F.col("trusted").alias(name + "_trusted"), value.alias(name)
    )


def judge(
    documents: DataFrame,
    trusted_ids: DataFrame,
    low: float = 0.0005,
    high: float = 0.995,
    margin: float = 0.1,
    prefix: str = "",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``perplexity``, ``lowest``, ``highest`` and ``good`` to ``documents``.

    ``documents`` needs ``doc_id``, ``text`` and ``lang`` and keeps its other columns, ``text`` only
    with ``keep_text``; the names of the new columns start with ``prefix``, and columns that have
    them already are replaced.  ``trusted_ids`` has the ``doc_id`` of the documents whose text is
    trusted; all of it is counted.  A document is good if its perplexity lies between the quantiles
    ``low`` and ``high`` of the trusted texts of its language, widened by the share ``margin``.  A
    missing language, or one without trusted texts, uses those of all trusted texts.  Missing and
    empty texts count as typical and are good.  Without any trusted text every document is good.
    """
    value, lowest, highest, good = (prefix + c for c in ("perplexity", "lowest", "highest", "good"))
    trusted = value + "_trusted"
    documents = documents.drop(value, lowest, highest, good, trusted)
    read = perplexity(documents, trusted_ids, value, keep_text)
    scored = read.where(trusted).select("lang", value)
    between = F.percentile_approx(value, [low, high], 20_000)
    overall = scored.agg(between).first()[0] or [0.0, float("inf")]
    by_language = scored.where("lang is not null").groupBy(F.col("lang").alias("_of_lang"))
    middle = F.percentile_approx(value, 0.5, 20_000)
    languages = by_language.agg(F.count("*").alias("_texts"), middle.alias("_middle"), between.alias("_own"))
    languages = sent_if_small(stored(languages, "perplexity-limits"))
    multiples = scored.join(languages, F.col("lang") == F.col("_of_lang")).select(F.col(value) / F.col("_middle"))
    multiples = multiples.toDF(value).agg(between).first()[0] or [1.0, 1.0]
    share = F.col("_texts") / (F.col("_texts") + HALFWAY)
    blended = [share * F.col("_own")[k] + (1 - share) * F.col("_middle") * x for k, x in enumerate(multiples)]
    limits = languages.select("_of_lang", F.array(*blended).alias("_limits"))
    chosen = F.coalesce("_limits", F.array(*map(F.lit, overall)))
    return (
        read.join(limits, F.col("lang") == F.col("_of_lang"), "left")
        .withColumns({lowest: chosen[0] / (1 + margin), highest: chosen[1] * (1 + margin)})
        .withColumn(good, F.col(value).between(F.col(lowest), F.col(highest)) | (F.lit(overall[1]) == float("inf")))
        .drop("_of_lang", "_limits", trusted)
    )
