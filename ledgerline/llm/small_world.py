"""A hierarchical navigable small-world graph over unit vectors, for use inside tasks.

Every vector is linked to near ones in different directions, on a few levels that thin out
upwards.  A search walks from the top level down and keeps a beam of the best vectors seen.
Inserts and searches run for many vectors at once, step by step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINKS = 16
#: Room for links back from later vectors.
SLOTS = 48
THINNING = 16
TOP = 256
BUILD_BEAM = 48
INSERTS = 1024
SEARCHES = 256
#: Beam entries whose links are followed in one step.
FOLLOWED = 4
#: A search with a wider beam takes longer than a comparison with all vectors.
WIDEST = 256


def points(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors that :meth:`SmallWorld.to_table` stored in ``column``."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


class Level:
    """The vectors of one level, as numbers of the vectors of the graph, and their links."""

    def __init__(self, nodes: np.ndarray, links: np.ndarray):
        self.nodes, self.links = nodes, links


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int):
    """Positions and cosines of the best vectors found for each query, the best first."""
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True  # an empty slot is position -1
    ids = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, np.float32)
    width = min(beam, entries.shape[1])
    ids[:, :width] = entries[:, :width]
    near[:, :width] = np.einsum("qwd,qd->qw", vectors[entries[:, :width]], queries)
    near[:, :width][entries[:, :width] < 0] = -np.inf
    seen[rows, ids] = True
    done = ids < 0
    while True:
        waiting = np.where(done, -np.inf, near)
        next_ones = np.argpartition(-waiting, min(FOLLOWED, beam - 1), axis=1)[:, :FOLLOWED]
        open_ones = np.take_along_axis(waiting, next_ones, 1) > -np.inf
        active = np.flatnonzero(open_ones.any(1))
        if not len(active):
            break
        chosen = np.where(open_ones, np.take_along_axis(ids, next_ones, 1), -1)[active]
        done[active[:, None], next_ones[active]] = True
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        found = np.where(seen[active[:, None], found], -1, found)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        fresh = found >= 0
        seen[np.repeat(active, fresh.sum(1)), found[fresh]] = True
        cosine = np.full(found.shape, -np.inf, np.float32)
        owner = np.repeat(active, fresh.sum(1))
        cosine[fresh] = np.einsum("nd,nd->n", vectors[found[fresh]], queries[owner])
        all_ids = np.concatenate([ids[active], found], 1)
        all_near = np.concatenate([near[active], cosine], 1)
        all_done = np.concatenate([done[active], ~fresh], 1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        ids[active], near[active], done[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_near, all_done))
    order = np.argsort(-near, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _spread_out(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` of the candidates: those closer to the vector than to any chosen before,
    then the nearest of the others."""
    between = np.matmul(vectors[ids], vectors[ids].transpose(0, 2, 1))
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (chosen & (between[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = ~blocked & (ids[:, k] >= 0) & (chosen.sum(1) < LINKS)
    rank = np.where(chosen, 2.0, 0.0) + np.where(ids >= 0, near, -9)
    best = np.argsort(-rank, axis=1)[:, :LINKS]
    return np.take_along_axis(ids, best, 1)


def _level(vectors: np.ndarray) -> np.ndarray:
    """The links among all ``vectors``, which are inserted in batches that double in size."""
    links = np.full((len(vectors) + 1, LINKS + SLOTS), -1, np.int32)
    used = np.zeros(len(vectors), np.int64)
    start = 0
    while start < len(vectors):
        end = min(len(vectors), start + min(INSERTS, max(64, start)))
        new = vectors[start:end]
        own = new @ new.T
        np.fill_diagonal(own, -np.inf)
        mates = np.argsort(-own, axis=1)[:, : min(LINKS, end - start)]
        ids, near = mates + start, np.take_along_axis(own, mates, 1)
        if start:
            entries = np.broadcast_to(np.linspace(0, start - 1, min(start, 32)).astype(int), (end - start, min(start, 32)))
            parts = [_search(vectors[:start], links[: start + 1], new[a : a + SEARCHES], entries[a : a + SEARCHES], BUILD_BEAM) for a in range(0, len(new), SEARCHES)]
            ids = np.concatenate([ids, np.concatenate([p[0] for p in parts])], 1)
            near = np.concatenate([near, np.concatenate([p[1] for p in parts])], 1)
        order = np.argsort(-near, axis=1)
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        ids = np.where(np.isfinite(near), ids, -1)
        chosen = _spread_out(vectors, ids, near)
        links[start:end, : chosen.shape[1]] = chosen
        back = chosen.ravel()
        source = np.repeat(np.arange(start, end), chosen.shape[1])[back >= 0]
        back = back[back >= 0]
        order = np.argsort(back, kind="stable")
        back, source = back[order], source[order]
        first = np.searchsorted(back, back)
        slot = used[back] + np.arange(len(back)) - first
        links[back, LINKS + slot % SLOTS] = source  # the oldest links back give way
        used += np.bincount(back, minlength=len(used))
        start = end
        links[-1] = -1
    return links


class SmallWorld:
    def __init__(self, vectors: np.ndarray, levels: list[Level] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.levels = levels or []
        if levels is None:
            nodes = np.arange(len(vectors))
            while True:
                self.levels.append(Level(nodes, _level(self.vectors[nodes])))
                if len(nodes) <= TOP:
                    break
                nodes = nodes[::THINNING]

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of up to ``beam`` near vectors for each query; -1 where fewer."""
        beam = min(beam, len(self.vectors))
        parts = []
        for a in range(0, len(queries), SEARCHES):
            some = np.ascontiguousarray(queries[a : a + SEARCHES], np.float32)
            top = self.levels[-1]
            entries = np.broadcast_to(np.arange(min(32, len(top.nodes))), (len(some), min(32, len(top.nodes))))
            for depth in range(len(self.levels) - 1, -1, -1):
                level = self.levels[depth]
                width = min(beam if depth == 0 else 16, len(level.nodes))
                ids, near = _search(self.vectors[level.nodes] if depth else self.vectors, level.links, some, entries, width)
                if depth:  # a vector at position p lies at p * THINNING one level below
                    entries = np.where(ids >= 0, ids * THINNING, ids[:, :1] * THINNING)
            parts.append((ids, near))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def within(self, queries: np.ndarray, beam: int, cosine: float) -> np.ndarray:
        """A row for each query, true for the vectors found at ``cosine`` or nearer.

        While all of a query's beam is that near, more may lie behind it, so the query searches
        again with twice the beam, and at last is compared with all vectors.
        """
        found = np.zeros((len(queries), len(self.vectors)), bool)
        left = np.arange(len(queries))
        while len(left) and beam <= WIDEST and beam < len(self.vectors):
            ids, near = self.nearest(queries[left], beam)
            hit = (near >= cosine) & (ids >= 0)
            row, column = np.nonzero(hit)
            found[left[row], ids[row, column]] = True
            left = left[hit.all(1)]
            beam *= 2
        for start in range(0, len(left), SEARCHES):
            some = left[start : start + SEARCHES]
            found[some] = queries[some].astype(np.float32) @ self.vectors.T >= cosine
        return found

    def recall(self, beam: int, cosine: float, sample: int = 512) -> float:
        """The share of partners that searches find, compared with all vectors.

        Searches start from sampled vectors, and from points that lie at ``cosine`` to them; the
        lower share of the two counts.
        """
        picked = np.linspace(0, len(self.vectors) - 1, min(sample, len(self.vectors))).astype(int)
        vectors = self.vectors[picked]
        aside = np.random.default_rng(len(picked)).normal(size=vectors.shape)
        aside -= (aside * vectors).sum(1, keepdims=True) * vectors
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        shares = [1.0]
        for points in (vectors, cosine * vectors + np.sqrt(1 - cosine**2) * aside):
            partners = points.astype(np.float32) @ self.vectors.T >= cosine - 1e-3
            if points is vectors:
                partners[np.arange(len(picked)), picked] = False
            count = partners.sum(1)
            found = (self.within(points, beam, cosine - 1e-3) & partners).sum(1)
            if count.any():
                shares.append(float((found[count > 0] / count[count > 0]).mean()))
        return min(shares)

    def to_table(self) -> pa.Table:
        """A row for each vector: its ``place``, the ``point``, and its ``links`` on all of its levels."""
        held = np.zeros(len(self.vectors), np.int64)
        for level in self.levels:
            held[level.nodes] += 1
        first = np.concatenate([[0], np.cumsum(held)])
        links = np.empty((first[-1], LINKS + SLOTS), np.int32)
        for depth, level in enumerate(self.levels):
            links[first[level.nodes] + depth] = level.links[:-1]
        return pa.table(
            {
                "place": pa.array(np.arange(len(held), dtype=np.int32)),
                "point": pa.array([v.tobytes() for v in self.vectors], pa.binary()),
                "links": pa.array([links[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
            }
        )

    @classmethod
    def from_table(cls, rows: pa.Table) -> SmallWorld:
        """The graph of all rows that :meth:`to_table` gave, in the order of their places."""
        links = np.frombuffer(b"".join(rows["links"].to_pylist()), np.int32).reshape(-1, LINKS + SLOTS)
        sizes = pc.binary_length(rows["links"]).to_numpy() // links[0].nbytes
        first = np.cumsum(sizes) - sizes
        levels, nodes = [], np.arange(rows.num_rows)
        for depth in range(sizes.max()):
            own = np.concatenate([links[first[nodes] + depth], np.full((1, LINKS + SLOTS), -1, np.int32)])
            levels.append(Level(nodes, own))
            nodes = nodes[::THINNING]
        return cls(points(rows["point"]), levels)
