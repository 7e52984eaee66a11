"""Shared lines, periodic runs and clusters against plain versions, on small rows made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import clusters, periodic_runs, repeated_lines

BLANKS = " \t\n\v\f\r"


def plain_runs(words):
    """Every period tried at every place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        place = period
        while place < len(words):
            last = place
            while last < len(words) and words[last] == words[last - period]:
                last += 1
            start, length = place - period, last - place + period
            if length >= max(6, 4 * period) and not any(words[start + p : last] == words[start : last - p] for p in range(1, period)):
                found.add((start, length, period))
            place = last + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        letters, words = rng.choice([1, 2, 3, 5]), []
        while len(words) < rng.randint(0, 60):
            part = [rng.randrange(letters + 2) for _ in range(rng.randint(1, 7))]
            words += part * rng.choice([1, 1, 3, 5]) + part[: rng.randint(0, len(part))]
        assert periodic_runs.runs(np.array(words, np.int64)) == plain_runs(words)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n ", "a a a a a", "x\ta  a\na a a a y", "a b " * 50_000, "A a " * 3, "é é " * 6, "a b c a b c a b c a b c d d d d d d"]
    rows = [(k, t, "own", "own") for k, t in enumerate([*texts, texts[4]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, place string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(documents).collect()}
    got = {k: ([tuple(x) for x in r.runs], r.collapsed) for k, r in found.items()}
    assert got[0] == got[1] == got[2] == ([], "") and got[3] == ([], "a a a a a")
    assert got[4] == got[9] == ([(1, 6, 1)], "x a y")
    assert got[5] == ([(0, 100_000, 2)], "a b")
    assert got[6] == ([], "A a A a A a") and got[7] == ([(0, 6, 1)], "é é")
    assert got[8] == ([(0, 12, 3), (12, 6, 1)], "a b c d")
    assert found[0].place == "own" and periodic_runs.collapse_runs(documents.limit(0)).count() == 0


def plain_lines(rows, least=3, chars=20):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    order = lambda x: -(1 << 63) if x is None else x
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = {k for k, ids in holders.items() if len(k) >= chars and len(ids) >= least and order(doc_id) != max(map(order, ids))}
        kept = [line for line in lines if key(line) not in gone]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


@pytest.mark.parametrize("places", [1 << 26, 1 << 10])
def test_shared_lines_equal_brute_force(spark, monkeypatch, places):
    """Also with filters so small that every line is suspected."""
    rng = random.Random(2)
    lines = [f"{'line ' * rng.randint(1, 6)}{k}" for k in range(60)] + ["é" * 19, "é" * 20, "", "x" * 5000, "İstanbul is a long line"]
    dress = [str, str.upper, lambda s: f" \t{s}\r", lambda s: f" {s}"]
    texts = ["\n".join(rng.choice(dress)(rng.choice(lines)) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    rows = list(enumerate(texts)) + [(90, None), (91, ""), (92, "\n"), (7, texts[7]), (7, texts[8]), (None, texts[3]), (None, texts[9])]
    documents = spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id long, text string, digest string, n_lines string")
    found = repeated_lines.drop_repeated_lines(documents.repartition(5), places=places)
    assert found.columns == ["doc_id", "digest", "text", "n_lines", "n_dropped"]
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()), key=str)
    assert got == plain_lines(rows)
    assert sum(r[2] for r in got) > 50
    monkeypatch.setattr(repeated_lines, "SENT", -1)  # documents are joined where the digests are too many
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in repeated_lines.drop_repeated_lines(documents).collect()), key=str) == got
    assert repeated_lines.drop_repeated_lines(documents.limit(0)).count() == 0


def plain_clusters(points, count, rounds):
    """``points``: vec_id and integer components, of usable vectors only."""
    by_hash = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [list(p[1]) for p in by_hash[:count]]
    for step in range(rounds + 1):
        nearest = []
        for _, point in points:
            distances = [sum((a - b) ** 2 for a, b in zip(point, c)) for c in centroids]
            nearest.append((distances.index(min(distances)), min(distances)))
        if step < rounds:
            for k in range(len(centroids)):
                own = [p for (_, p), (c, _) in zip(points, nearest) if c == k]
                if own:
                    centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, c, d) for (i, _), (c, d) in zip(points, nearest)), centroids


@pytest.mark.parametrize("size", [0, 3, 400])
def test_clusters_equal_brute_force(spark, size):
    rng = np.random.default_rng(3)
    given = np.round(rng.normal(size=(size, 4)) * rng.choice([0.01, 1, 50], (size, 1)), 2)
    given[size // 2 :: 3] = given[: len(given[size // 2 :: 3])]  # copies and ties
    rows = [(k, v.tolist(), "own") for k, v in enumerate(given)]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1e300] * 4]
    vectors = spark.createDataFrame(rows + [(900 + k, v, "own") for k, v in enumerate(odd)], "vec_id long, embedding array<double>, cluster string")
    found, centroids = clusters.cluster_vectors(vectors.repartition(3), clusters=12, rounds=4, dimensions=4)
    points = [(k, [int(np.floor(256 * x)) for x in v]) for k, v, _ in rows]
    expected, expected_centroids = plain_clusters(points, 12, 4) if rows else ([], [])
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == expected_centroids


def test_bounds_are_never_too_high():
    rng = np.random.default_rng(4)
    for spread in (3, 1 << 27):
        points = rng.integers(-spread, spread, (3000, 5))
        centroids = np.vstack([points[:8], points[:2]])
        pivots = clusters.spread_pivots(centroids)
        exact = clusters.squared(points, centroids)
        bounds = clusters.lower_bounds(np.sqrt(clusters.squared(points, pivots)), centroids, pivots)
        assert (bounds * (1 - clusters.SLACK) <= np.sqrt(exact) * (1 + clusters.SLACK)).all()
        best, distance = clusters.nearest(points, np.sqrt(clusters.squared(points, pivots)), centroids, pivots)
        assert (best == exact.argmin(1)).all() and (distance == exact.min(1)).all()
