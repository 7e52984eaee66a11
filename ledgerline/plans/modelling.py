"""Preparing model rows, fitting the fraud forest and scoring: the pieces of the score job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import model, sampling, star
from ledgerline.session import cut_lineage

SPLIT_SEED = 42


@dataclass
class ModelRows:
    """Encoded model rows with their split, and the code table fitted on all of them."""

    rows: DataFrame
    codes: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def join_rows(
    fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, hot: list | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The star join, without rows whose account age is unknown."""
    return model.model_rows(star.feature_join(fact, dim_customer, dim_date, hot=hot, keep=keep))


def fit_codes(rows: DataFrame) -> DataFrame:
    """The code table of the categories in ``rows``, which are read once."""
    categories = list(model.CATEGORICAL)
    return cut_lineage(model.fit_label_codes(cut_lineage(rows.select(*categories).distinct()), categories))


def prepare(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, hot: list | None = None, seed: int = SPLIT_SEED, keep: tuple[str, ...] = ()) -> ModelRows:
    """Star-join, keep rows with a known account age, encode, and split 80/20 by class.

    The codes are fitted on all model rows before the split.  Each stage is checkpointed to
    the shared checkpoint folder: the split reads its input three times and training reads
    the train side many times, so later plans start from files instead of re-planning (and,
    after a lost executor, recomputing) the whole star join.
    """
    rows = cut_lineage(join_rows(fact, dim_customer, dim_date, hot, keep))
    codes = fit_codes(rows)
    encoded = cut_lineage(model.encode(rows, codes))
    split = cut_lineage(sampling.stratified_split(encoded, "fraud_label", 0.2, seed))
    return ModelRows(split, codes)


@dataclass
class FittedForest:
    forest: model.Forest
    weights: DataFrame


def fit(prepared: ModelRows, settings: model.ForestSettings = model.ForestSettings()) -> FittedForest:
    """Balanced class weights from the train side, then the forest on weighted train rows."""
    weights = cut_lineage(model.class_weights(prepared.train))
    train = model.assemble(model.with_weights(prepared.train, weights)).select("features", "fraud_label", "weight")
    train.persist(StorageLevel.MEMORY_AND_DISK)
    forest = model.train_forest(train, settings)
    train.unpersist()
    return FittedForest(forest, weights)


def score(fitted: FittedForest, prepared: ModelRows) -> DataFrame:
    """Every model row with ``prediction`` and ``p_fraud``, train and test alike."""
    return model.predict(fitted.forest, model.assemble(prepared.rows))
