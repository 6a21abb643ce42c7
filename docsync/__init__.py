"""docsync: turn logs of JSON order messages into keyed, search-ready documents on Spark.

The package is a set of DataFrame -> DataFrame functions and Column helpers that behave
the same on batch DataFrames and on Structured Streaming DataFrames:

* ``sources``   - the message-log schema, archive and Kafka readers, byte decoding.
* ``functions`` - column expressions: JSON field extraction, strict integer parsing,
                  GMT timestamp text, the document type rules.
* ``operators`` - validation with rejection reasons, latest-row-per-key upserts,
                  skew-safe ordered sequencing, index actions and bulk requests.
* ``sinks``     - bulk-index delivery through a caller-given transport, foreach writers.
* ``streaming`` - checkpointed streaming jobs with idempotent per-micro-batch table writes.
* ``plans``     - named jobs and reports over the message archive and index logs,
                  each taking ``(spark, data_dir)`` and returning a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
