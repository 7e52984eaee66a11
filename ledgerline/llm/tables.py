"""Small helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later plans then start from files that every executor sees, so a lost executor costs the
    tasks it ran and not the stages before.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it has at most
    ``rows`` rows.  A join with a larger one moves both sides."""
    return F.broadcast(df) if df.count() <= rows else df


def return_memory() -> None:
    """Give memory that is no longer used back to the system.

    The driver's process would else keep what fitting a model took for as long as the session lasts,
    and Python workers what a task took while they wait for the next one.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
