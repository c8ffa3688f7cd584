"""Raw (Bronze) records: every landed line, unchanged, plus its field text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.fields import PAYMENT_FIELDS, extra_fields, field_text, parse_fields

BRONZE_PAYMENT_COLUMNS = (
    "source_file",
    "line_no",
    "raw_line",
    *PAYMENT_FIELDS,
    "extra_fields",
    "is_corrupt",
    "ingested_at",
)


def parse_with_rescue(lines: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS) -> DataFrame:
    """One row per landed line: the raw line, one text column per known field,
    every other top-level field in ``extra_fields`` and an ``is_corrupt`` flag.

    Input columns: ``source_file, line_no, line, landed_at``. Nothing is typed
    and nothing is dropped, so a new or odd field can never stop ingestion.
    """
    # The map is produced by a one-element generator so that it is computed
    # once per line: filters on derived columns are not pushed below a
    # generator, and would otherwise re-parse the line for every reference.
    parsed = lines.select(
        "source_file",
        "line_no",
        F.col("line").alias("raw_line"),
        F.explode(F.array(F.struct(parse_fields(F.col("line")).alias("m")))).alias("_parsed"),
        F.col("landed_at").alias("ingested_at"),
    ).select("source_file", "line_no", "raw_line", F.col("_parsed.m").alias("_fields"), "ingested_at")
    return parsed.select(
        "source_file",
        "line_no",
        "raw_line",
        *[field_text(F.col("_fields"), f).alias(f) for f in fields],
        extra_fields(F.col("_fields"), fields).alias("extra_fields"),
        F.col("_fields").isNull().alias("is_corrupt"),
        "ingested_at",
    )


def evolve_schema(lines: DataFrame, first: Sequence[str] = PAYMENT_FIELDS) -> DataFrame:
    """The readable lines with a text column for every field that any of them has.

    After ``source_file`` and ``line_no`` come those of the ``first`` fields that occur,
    then all others by name; a line without a field reads NULL. Column names do not
    tell case apart: where a field's name is taken in that sense, the column gets a
    number, as in ``status`` and ``Status_2``. Only the field names travel to the driver.
    """
    parsed = lines.select("source_file", "line_no", F.explode(F.array(F.struct(parse_fields(F.col("line")).alias("m")))).alias("parsed"))
    records = parsed.select("source_file", "line_no", F.col("parsed.m").alias("fields")).filter("fields IS NOT NULL")
    seen = {r["name"] for r in records.select(F.explode(F.map_keys("fields")).alias("name")).distinct().collect()}
    taken, columns = {"source_file", "line_no"}, []
    for name in [*(f for f in first if f in seen), *sorted(seen - {*first})]:
        column, number = name, 1
        while column.lower() in taken:
            number += 1
            column = f"{name}_{number}"
        taken.add(column.lower())
        columns.append(field_text(F.col("fields"), name).alias(column))
    return records.select("source_file", "line_no", *columns)
