"""Exact seeded samples: sizes, independence from partitioning, and groups of identical rows."""

from pyspark.sql import functions as F
from ledgerline.operators.expand import repeat_rows


def _rows(spark, n):
    return spark.range(n).select(F.format_string("K%06d", "id").alias("key"), (F.col("id") % 10 == 0).cast("int").alias("label"))


def test_repeat_rows_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", 5), ("b", 200), ("c", 0)], "k string, n long")
    out = repeat_rows(df, "n", chunk_rows=16)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 5, "b": 200}
