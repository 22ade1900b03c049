"""allelix: pharmacogenomic variant processing and drug-risk analytics on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function (usable with
``DataFrame.transform``) built from Spark SQL expressions, so Catalyst can push
filters into the Parquet scans, prune columns and pick join strategies.

Sub-packages:

* ``sources``   - table, VCF-text and variant-file readers; sinks and ledgers
* ``functions`` - column expressions shared by the operators (levels, INFO keys, text)
* ``operators`` - analytics over runs, variant aggregates, assessment rules, features
* ``ml``        - MLlib training, cross-validation, voting, scoring and model bundles
* ``plans``     - end-to-end batch jobs (variant ETL, assessment, staged loads)
* ``streaming`` - Structured Streaming versions of ingest, status and summaries

Nothing here gives clinical advice; the outputs are data-processing results.
"""

__version__ = "0.1.0"
