"""The forest on real model rows: shapes, importances and hold-out quality."""

import math

import pytest

import oracle
from ledgerline.plans import modelling, standard


@pytest.fixture(scope="module")
def fitted(spark):
    c = standard.cleansed(spark, oracle.data_dir("sf0.01"))
    prepared = modelling.prepare(c.fact, c.dim_customer, c.dim_date, hot=c.hot_customers)
    return prepared, modelling.fit(prepared)


def test_forest_shape(fitted):
    _, f = fitted
    assert len(f.forest.trees) == 100
    assert all(t.depth <= 8 and t.numNodes % 2 == 1 and t.numNodes <= 511 for t in f.forest.trees)


def test_trees_are_fitted_a_few_at_a_time(fitted):
    _, f = fitted
    assert [len(group.trees) for group in f.forest.groups.stages] == [25] * 4
