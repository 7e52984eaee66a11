"""Turning a row with a count back into that many rows, without overloading one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one group produced by a single generator step; larger groups are first split into
# chunks of this size and spread over tasks.
CHUNK_ROWS = 1 << 16


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count of 0 or null disappear).

    A group of copies can hold a large share of a table.  Rows whose count exceeds
    ``chunk_rows`` are cut into chunks that are shuffled over tasks before they are
    expanded, so no task generates more than ``chunk_rows`` copies of one row.
    """
    columns = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    positive = df.where(n > 0)
    small = positive.where(n <= F.lit(chunk_rows)).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("_copy")
    )
    chunked = (
        positive.where(n > F.lit(chunk_rows))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("div", n - 1, F.lit(chunk_rows)))))
        .withColumn("_len", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * F.lit(chunk_rows)))
    )
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in columns], F.col("_chunk")))
    big = spread.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))).alias("_copy"))
    return small.unionByName(big).drop("_copy")
