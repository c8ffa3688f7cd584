"""Payments analytics on Apache Spark.

Raw payment, customer-change and merchant feeds go in; a raw (Bronze) layer,
a validated and deduplicated (Silver) layer, a versioned customer history and
business (Gold) tables come out, together with a star schema, data profiles
and fraud alerts.

Sub-packages:

* ``sources``   - reading the landed feeds and writing stored tables;
* ``functions`` - column expressions (field text, amount and time parsing);
* ``operators`` - reusable DataFrame-to-DataFrame building blocks;
* ``plans``     - the named jobs, each a function of ``(spark, feed_root)``;
* ``streaming`` - Structured Streaming versions of ingestion and upkeep.
"""

__version__ = "0.1.0"
