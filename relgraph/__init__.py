"""relgraph: relational tables to labels, features and heterogeneous graphs on Spark.

The library turns entity tables (persons, members, loans) and their one-to-many
event tables (diagnoses, drugs, hospital stays, transactions) into time-aware
labels, encoded features and node/edge DataFrames, extracts each entity's
neighbourhood with joins, and scores, trains and explains graph classifiers.

Layout:

- ``sources``    declared table schemas, Parquet/CSV readers and writers, ingest checks
- ``functions``  column expressions (code letters, day arithmetic, hashing, encoders)
- ``operators``  DataFrame -> DataFrame building blocks (dense ids, splits, graphs, layers)
- ``models``     NumPy models that run inside Spark tasks (training, attributions)
- ``plans``      end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
- ``llm``  operators that prepare text corpora for language-model training (optional)
"""

__all__ = ["session"]
