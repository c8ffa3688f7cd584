"""Exact duplicates: a tree merge of digest runs.

Every partition's documents form a run of text digests. Runs are merged
``fan_in`` at a time, level by level, until one is left; at each level equal
digests collapse to one row that keeps the surviving identifier and the number
of copies. A text copied into a third of all documents therefore shrinks
inside its own runs first, and no task ever holds all its copies. Only digests
and identifiers are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import ascii_lower, settled


def exact_duplicates(docs: DataFrame, fan_in: int = 32, keep: str = "max") -> DataFrame:
    """For each document, which of the documents with the same text stays.

    Texts are the same when equal after lower-casing A-Z. ``keep`` says whether
    the largest (``max``) or smallest (``min``) ``doc_id`` of a group stays.
    Copies are matched by SHA-256 together with the length of the text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per row of ``docs``. A null text counts as empty.
    Rows that repeat a ``doc_id`` count as copies and share its verdict; a null
    ``doc_id`` only stays when its whole group has none.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    digests = settled(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.spark_partition_id().alias("run"),
        )
    )
    merged = surviving_ids(digests, fan_in, F.max if keep == "max" else F.min)
    return digests.join(merged, ["digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def surviving_ids(digests: DataFrame, fan_in: int, best: Callable[[str], Column]) -> DataFrame:
    """Merge the runs of ``digests`` down to one row per digest."""
    n_runs = digests.rdd.getNumPartitions()
    runs = digests.select("digest", "n_bytes", "run", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    while True:
        n_runs = -(-n_runs // fan_in)
        by = ["digest", "n_bytes"] + ([F.floor(F.col("run") / fan_in).alias("run")] if n_runs > 1 else [])
        runs = runs.groupBy(*by).agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        if n_runs <= 1:
            return runs
