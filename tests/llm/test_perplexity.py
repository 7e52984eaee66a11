"""Perplexity against a plain count over all texts; the texts are made up for this test."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality


def plain_model(texts, signs):
    """The probability of the last character of an n-gram, from the texts of one half."""
    padded = ["\n" * 4 + t for t in texts]
    levels = [Counter(t[k : k + 5] for t in padded for k in range(len(t) - 4))]
    while len(levels) < 5:
        levels.append(Counter(gram[1:] for gram in levels[-1]))

    def discount(level, count):
        once, twice, thrice, more = (max(sum(c == k for c in level.values()), 1) for k in (1, 2, 3, 4))
        k, a, b = [(1, once, twice), (2, twice, thrice), (3, thrice, more)][min(count, 3) - 1]
        return min(max(0.05, k - (k + 1) * once / (once + 2 * twice) * b / a), k)

    def probability(gram):
        if not gram:
            return 1 / signs
        level = levels[5 - len(gram)]
        after = [c for other, c in level.items() if other[:-1] == gram[:-1]]
        below = probability(gram[1:])
        if not after:
            return below
        own = level[gram] - discount(level, level[gram]) if gram in level else 0
        return (own + sum(discount(level, c) for c in after) * below) / sum(after)

    return probability


def test_perplexity_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(quality, "FREQUENT", 40)  # both ways to look n-grams up are used
    rng = random.Random(4)
    texts = ["".join(rng.choices("abé 日", weights=[5, 3, 2, 3, 1], k=40)) for _ in range(12)]
    texts += ["", None, "a", "\U0001f600 ab", texts[0]]
    documents = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, lang string, row long")
    trusted = {*range(8), 12}
    ids = documents.where(F.col("doc_id").isin(*trusted)).select("doc_id")
    found = {r.doc_id: r for r in quality.perplexity(documents, ids, "value").collect()}

    half = {r.doc_id: r.half for r in documents.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")).collect()}
    signs = len(set("".join(t or "" for t in texts)))
    models = [plain_model([texts[k] for k in sorted(trusted) if half[k] == h], signs) for h in (0, 1)]
    logs = {}
    for k, text in enumerate(texts):
        padded = "\n" * 4 + (text or "")
        logs[k] = sum(math.log(models[1 - half[k]](padded[i : i + 5])) for i in range(len(padded) - 4))
    usual = sum(logs[k] for k in trusted) / sum(len(texts[k]) for k in trusted)
    assert set(found) == set(logs)
    for k, text in enumerate(texts):
        expected = math.exp(-(logs[k] + 100 * usual) / (len(text or "") + 100))
        assert found[k].value == pytest.approx(expected, rel=1e-9)
        assert (found[k].text, found[k].row) == (text, k)


def test_counting_takes_little_memory():
    rng = np.random.default_rng(2)
    texts = ["".join(map(chr, rng.integers(97, 123, 4000))) for _ in range(2000)]  # made up: most n-grams are new
    batch = pa.RecordBatch.from_pydict({"text": texts, "counted": pa.array([k % 2 for k in range(2000)], pa.int32())})
    tracemalloc.start()
    uses = sum(pc.sum(found.column("uses")).as_py() for found in quality._count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert uses == 2000 * 4000
    assert peak < 300e6
