"""ledgerline: data governance, fraud scoring and reporting for retail-banking exports on Spark.

The library turns dirty customer and transaction exports into a checked star schema, scores
transactions with an MLlib random forest and produces dashboard reports.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``    readers and writers: raw tables, CSV, JSON, the versioned warehouse.
* ``functions``  column expressions shared by the operators (money, rates, dates, hashing).
* ``operators``  DataFrame -> DataFrame building blocks (rules, profiles, samples, model, reports).
* ``plans``      the jobs built from them (govern, score, report, nightly) and ready-made queries.
* ``streaming``  Structured Streaming versions of the cleansing, volume, funnel and score jobs.
"""

__all__ = ["schemas"]
