"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Its documents are all taken the whole number of times
that fits into the target.  The rest of the target is a sample: each document draws a random
number, and documents are ranked by the odds of that number divided by the odds of being
included.  The lowest ranks are taken until the rest is used up.

A few documents can hold most words of a source.  So the large ones are sampled first, to
their share of the rest, and the small ones then fill what is still open.

No source is ever sorted as a whole.  Ranks are counted in buckets, the bucket in which the
rest runs out is found from the counts, and only the documents of that bucket are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Text between runs of white space counts as a word.
WORD = r"[^\x20\x09-\x0D]+"

BUCKETS = 1 << 16


def size_of(text: Column | str) -> Column:
    """The number of words in a text; 0 if it is missing."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target`` in words.

    Sources in code-point order, a missing source last, take the weights in turn and divide
    ``share`` times all words by them.  No target exceeds ``most`` times its source; what is
    cut off there goes to the other sources by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weight, (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("limit", most * F.col("source_size"))
    )
    # Sources reach their limit in this order as the words per unit of weight rise.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = sources.withColumn("level", left / open_weight).withColumn(
        "full", F.col("limit") <= F.col("level") * F.col("weight")
    )
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return levelled.withColumn("level", level).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"),
    )


def _draw(ranked: DataFrame, rests: DataFrame) -> DataFrame:
    """The rows of ``ranked`` with ``drawn``: whether the row is among the lowest ranks of its
    source whose sizes come nearest to the source's ``rest``."""
    # Within a source, ranks rise with the random numbers, which fill the buckets evenly.
    rows = ranked.withColumn("bucket", F.floor(F.col("uniform") * BUCKETS))
    upto = Window.partitionBy("source").orderBy("bucket")
    cuts = (
        rows.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .join(rests, F.col("source").eqNullSafe(F.col("rest_source")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .groupBy("rest_source", "rest")
        .agg(F.min_by("bucket", "bucket").alias("cut"), F.min("before").alias("before"))
        .select("rest_source", F.col("rest").alias("cut_rest"), "cut", "before")
    )
    cut = rows.join(rests, F.col("source").eqNullSafe(F.col("rest_source")), "left").drop("rest_source")
    cut = cut.join(cuts, F.col("source").eqNullSafe(F.col("rest_source")), "left").drop("rest_source")
    at_cut = F.coalesce(F.col("bucket") == F.col("cut"), F.lit(False))
    # Without a cut the rest is either nothing or more than there is.
    clear = cut.where(~at_cut).withColumn(
        "drawn",
        F.when(F.col("cut").isNotNull(), F.col("bucket") < F.col("cut")).otherwise(
            F.coalesce(F.col("rest"), F.lit(0.0)) > 0
        ),
    )
    inside = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    split = cut.where(at_cut).withColumn("drawn", taken + F.col("size") / 2 <= F.col("rest"))
    return clear.unionByName(split).select(*ranked.columns, "drawn")


def mix(
    documents: DataFrame,
    share: float = 1.5,
    weights: Sequence[float] = (3, 1, 2),
    most: float = 2.0,
    seed: int = 17,
    large: float = 0.01,
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    one row per row of it: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (of its source, in words), ``copies`` and ``taken`` (words taken, repeats counted).

    ``large`` is the share of its source above which a document is sampled before the others.
    A missing or empty text has size 0 and is never drawn beyond the whole copies.  A missing
    source is a source.  Repeated rows are sampled like any others.  The draw depends only on
    ``seed``, ``doc_id`` and size, so reruns agree.
    """
    sizes = stored(
        documents.select("doc_id", "source", size_of("text").alias("size")),
        "document-sizes",
    )
    targets = stored(source_targets(sizes, share, weights, most), "source-targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = targets.select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        F.floor(ratio).alias("whole"),
        (ratio - F.floor(ratio)).alias("inclusion"),
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    inclusion = F.col("inclusion")
    ranked = stored(
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("uniform", uniform)
        .withColumn(
            "rank",
            F.coalesce(
                F.try_divide(F.col("uniform") / (1 - F.col("uniform")), inclusion / (1 - inclusion)), F.lit(1e300)
            ),
        )
        .withColumn("is_large", F.col("size") > large * F.col("source_size")),
        "ranked-documents",
    )
    is_large = F.col("is_large")
    large_rests = (
        ranked.where(is_large)
        .groupBy(F.col("source").alias("rest_source"))
        .agg((F.sum("size") * F.first("inclusion")).alias("rest"))
    )
    large_drawn = stored(_draw(ranked.where(is_large), large_rests), "large-documents")
    used = large_drawn.where("drawn").groupBy(F.col("source").alias("used_source")).agg(F.sum("size").alias("used"))
    small_rests = (
        plan.select(F.col("of_source").alias("rest_source"), (inclusion * F.col("source_size")).alias("all"))
        .join(used, F.col("rest_source").eqNullSafe(F.col("used_source")), "left")
        .select("rest_source", (F.col("all") - F.coalesce("used", F.lit(0))).alias("rest"))
    )
    drawn = large_drawn.unionByName(_draw(ranked.where(~is_large), small_rests))
    copies = F.col("whole") + (F.col("drawn") & (F.col("size") > 0)).cast("long")
    return drawn.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
