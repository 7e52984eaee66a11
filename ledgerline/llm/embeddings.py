"""Near-duplicate embeddings: small-world graphs per shard, exact links, and their components.

1. Equal vectors are folded into one, with a count.  The distinct ones are dealt into shards, and
   a task builds a navigable small-world graph of each.  The beam of its searches is doubled
   until they find nearly all partners of a sample.
   A graph is stored as one row for each vector, so that it moves like any other table.
2. Every vector searches every shard, in blocks, and widens its beam until its last hit is too
   far away for a link.  What is tied by hits makes a family.
3. Within a family, all pairs are compared in double precision, in blocks of bounded size.  Pairs
   whose cosine reaches the limit are links; they are counted exactly and make the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import block_pairs, components, smallest_reached
from ledgerline.llm.small_world import SmallWorld, points
from ledgerline.llm.tables import stored

#: Vectors of one graph.  A copy of it moves for every block of vectors that search it, so blocks are
#: as large once there are ``BLOCKS`` of them; fewer vectors make smaller ones.
SHARD, BLOCK, BLOCKS = 1 << 16, 1 << 13, 8
BEAM, LEAST_RECALL = 32, 0.99


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row of length 1 for each vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _graph(limit: float):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        graph = SmallWorld(_matrix(rows["vector"]))
        beam = BEAM
        while beam < rows.num_rows and graph.recall(beam, limit) < LEAST_RECALL:
            beam *= 2
        found = graph.to_table()
        return (
            found.add_column(0, "shard", rows["shard"])
            .add_column(1, "beam", pa.array(np.full(len(rows), beam, np.int32)))
            .add_column(2, "vec_id", rows["vec_id"].cast(pa.int64()))
        )

    return run


def _tied(low: np.ndarray, others: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest numbers that the rows and columns of ``hits`` reach, from those they have."""
    most = np.iinfo(np.int64).max
    while True:
        lower = np.minimum(low, np.broadcast_to(others, hits.shape).min(1, initial=most, where=hits))
        beyond = np.minimum(others, np.broadcast_to(lower[:, None], hits.shape).min(0, initial=most, where=hits))
        if (lower == low).all() and (beyond == others).all():
            return low, others
        low, others = lower, beyond


def _searched(limit: float):
    """Ties between vectors that hits connect: few for each vector, however many hits it has."""

    def run(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if queries.num_rows and graphs.num_rows:
            graphs = graphs.sort_by("place")
            graph, ids, beam = SmallWorld.from_table(graphs), graphs["vec_id"].to_numpy(), graphs["beam"][0].as_py()
            own, vectors = queries["vec_id"].to_numpy(), points(queries["point"])
            reached = ids.copy()
            for start in range(0, len(own), 256):
                some = own[start : start + 256]
                hits = graph.within(vectors[start : start + 256], beam, limit - 1e-3)
                places = np.flatnonzero(hits.any(0))
                low, lower = _tied(some, reached[places], hits[:, places])
                new = lower < reached[places]
                a += [some[low != some], ids[places[new]]]
                b += [low[low != some], lower[new]]
                reached[places] = lower
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _counted(limit: float):
    """For a pair of blocks, each vector's links into the other block, and the smallest vector
    that it reaches within the two."""

    def run(group: pa.Table) -> pa.Table:
        ids, vectors, mine = group["vec_id"].to_numpy(), _matrix(group["vector"]), group["mine"].to_numpy()
        copies = group["copies"].to_numpy()
        linked = vectors @ vectors.T >= limit
        np.fill_diagonal(linked, False)
        across = mine[:, None] != mine[None, :] if group["one"][0] != group["two"][0] else True
        return pa.table(
            {
                "vec_id": pa.array(ids, pa.int64()),
                "low": pa.array(smallest_reached(ids, linked)),
                "n": pa.array((linked & across) @ copies, pa.int64()),
            }
        )

    return run


def linked_embeddings(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors whose cosine reaches ``cosine``.

    ``embeddings`` needs ``vec_id`` (integer, unique) and ``embedding`` (an array of numbers, all
    of one length); other columns are ignored.  Returns one row per row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest ``vec_id``
    reachable by links, itself included) and ``kept`` (whether it is that vector).

    Missing vectors, empty ones, zero vectors, and vectors with a missing or infinite component
    or one that is not a number link with nothing.
    """
    numbers = F.col("vector")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.size(numbers) > 0) & ~odd & F.exists(numbers, lambda x: x != 0) & F.col("vec_id").isNotNull()
    source = vectors.withColumn("vector", F.when(sound, numbers))
    usable = stored(
        source.where(numbers.isNotNull()).groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    total = usable.count()
    shards = max(1, -(-total // SHARD))
    usable = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    graphs = stored(
        usable.groupBy("shard").applyInArrow(
            _graph(cosine), "shard int, beam int, vec_id long, place int, point binary, links binary"
        ),
        "vector-graphs",
    )
    blocks = max(1, min(BLOCKS, -(-total // BLOCK)), shards)
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = graphs.select("vec_id", "point", part.alias("part"), every(shards).alias("shard"))
    asked = graphs.withColumn("part", every(blocks))
    links = (
        queries.groupBy("shard", "part")
        .cogroup(asked.groupBy("shard", "part"))
        .applyInArrow(_searched(cosine), "a long, b long")
    )
    loose = components(links).select(F.col("node").alias("vec_id"), F.col("component").alias("family"))
    members = usable.select("vec_id", "vector", "copies").join(loose, "vec_id")
    counted = stored(
        block_pairs(members, "family", "vec_id", 256, 1024)
        .groupBy("family", "one", "two")
        .applyInArrow(_counted(cosine), "vec_id long, low long, n long"),
        "vector-links",
    )
    groups = components(counted.select("vec_id", "low")).select(F.col("node").alias("linked_id"), "component")
    partners = counted.groupBy(F.col("vec_id").alias("counted_id")).agg(F.sum("n").alias("n"))
    found = (
        usable.join(partners, F.col("vec_id") == F.col("counted_id"), "left")
        .join(groups, F.col("vec_id") == F.col("linked_id"), "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    return (
        source.join(found, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", F.col("vec_id")).cast("long").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
