"""tabforge: tabular preparation and binary classification on Spark.

The package turns a wide customer feature extract into model-ready rows, learns
and replays preprocessing rules (mode and mean imputation, top-50 one-hot
vocabularies, standard scaling), compares datasets, monitors logged model scores,
and trains and evaluates gradient-boosted classifiers, all as DataFrame jobs.

Layout:

* ``sources``   readers and writers: Parquet tables, CSV, JSON records with a
                stored schema, JDBC, rule tables, scoring records.
* ``functions`` column expressions: indicator labels, type names, statistics.
* ``operators`` reusable DataFrame operators: latest-row merge, value counts,
                rule fitting and application, profiles, metrics, sampling,
                lookups and request validation.
* ``plans``     end-to-end jobs built from the operators, each a function of
                ``(spark, data_dir)`` or of DataFrames.
* ``streaming`` Structured Streaming versions of the ingestion, merge, lookup
                and scoring jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
