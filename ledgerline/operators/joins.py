"""Joins that stay balanced when one key holds a large share of the rows.

A single corporate customer can own a tenth or more of all transactions.  A plain shuffle
join sends every row of that key to one task.  ``hot_key_join`` finds the keys that hold at
least ``1 / max_hot_keys`` of the left rows (so there are at most ``max_hot_keys`` of them,
a bound that does not grow with the data) and salts them: their rows are spread over many
shuffle partitions, and only the few right rows of those keys are repeated per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many keys are treated as hot; each holds at least 1/1024 of the left rows.
MAX_HOT_KEYS = 1024

# A right side is broadcast only when it has at most this many rows (checked by a count).
BROADCAST_ROW_LIMIT = 2_000_000


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS, min_rows: int = 10_000) -> list:
    """Values of ``key`` holding at least ``1/max_hot_keys`` of the rows and ``min_rows`` rows.

    Runs one aggregate over the key column only (partial aggregation on each task), and
    brings back at most ``max_hot_keys`` values.
    """
    counts = df.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))  # from the same counts, so the rows are read once
    hot = (
        counts.crossJoin(F.broadcast(total))
        .where((F.col("_n") * F.lit(max_hot_keys) >= F.col("_total")) & (F.col("_n") >= F.lit(min_rows)))
        .select(key)
        .limit(max_hot_keys)
    )
    return [row[0] for row in hot.collect()]


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``row_limit`` rows (counts at most ``row_limit + 1``)."""
    return df.limit(row_limit + 1).count() <= row_limit


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its size is checked to be within ``row_limit`` rows."""
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


# Where a table is dealt by key, a task gets about this many rows at most.
ROWS_PER_TASK = 1 << 19


def dealt(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys``.

    For large tables the number of partitions follows from ``rows``, so that grouping or joining them
    takes a task no more memory however many rows there are.  Spark would merge partitions by their
    compressed size, which says little about that.
    """
    wanted = -(-rows // ROWS_PER_TASK)
    if wanted > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(wanted, *keys)
    return df.repartition(*keys)


# Salts per hot key: its rows are spread over this many shuffle partitions.
SALT_BUCKETS = 256


SALT = "_salt"


def with_salt(df: DataFrame, key: str, keys: list, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """``df`` with a salt from the hash of its row where ``key`` is missing or one of ``keys``, else 0."""
    spread = F.col(key).isNull() | F.col(key).isin(keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    return df.withColumn(SALT, F.when(spread, salt).otherwise(0))


def hot_key_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    keys: list | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join on ``key`` for ``inner``, ``left`` and ``left_semi``, spreading hot keys.

    ``keys`` are the hot values (found with :func:`hot_keys` on ``left`` when not given).
    Each left row of a hot key gets a salt from its row hash; the right rows of hot keys
    (at most ``max_hot_keys`` keys) are repeated once per salt.  One shuffle join on
    ``(key, salt)`` then sends a hot key's rows to ``salt_buckets`` tasks, reads each side
    once, and gives exactly the rows of the plain join.  In a left join, rows without a key
    match nothing but stay, so they get a salt too.

    Rows that :func:`with_salt` gave a salt for the same ``keys`` keep it; if they are dealt by key and
    salt already, the join does not move them again.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    if keys is None:
        keys = hot_keys(left, key)
    columns = [c for c in left.columns if c != SALT]
    if how != "left_semi":
        columns += [c for c in right.columns if c != key]
    if not keys and how != "left" and SALT not in left.columns:
        return left.join(right, key, how).select(*columns)
    salted_left = left if SALT in left.columns else with_salt(left, key, keys, salt_buckets)
    hot_right = F.coalesce(F.col(key).isin(keys), F.lit(False))
    salts = F.when(hot_right, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn(SALT, F.explode(salts))
    joined = salted_left.join(salted_right, [key, SALT], how)
    return joined.select(*columns)
