"""The named jobs. Each is a function of ``(spark, feed_root)`` returning a DataFrame.

``feed_root`` is a folder holding the landed feeds (see ``paysift.sources.feeds``).
Jobs that store a table write it below the session's shared folder
(``spark.checkpoint.dir``) and return the stored table read back.
"""
