"""Quality rules of the Silver payments layer.

Every rule is a column expression; a row is valid when its list of reasons is
empty. The list is never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.parsing import amount_value, event_time_value

# Rejection reason codes, in the order they are listed on a row. They are the
# codes the feed's owners use in their quarantine reports.
MALFORMED = "ligne_json_illisible"
CUSTOMER_NULL = "customer_id_null"
MERCHANT_NULL = "merchant_id_null"
AMOUNT_INVALID = "amount_invalide"
EVENT_TS_INVALID = "event_ts_invalide"
EVENT_TS_FUTURE = "event_ts_futur"
STATUS_INVALID = "status_invalide"
UNKNOWN_MERCHANT = "merchant_id_inconnu"

RULES = (
    MALFORMED,
    CUSTOMER_NULL,
    MERCHANT_NULL,
    AMOUNT_INVALID,
    EVENT_TS_INVALID,
    EVENT_TS_FUTURE,
    STATUS_INVALID,
)

# Payment statuses the feed may send, exactly as written.
VALID_STATUSES = ("SUCCESS", "FAILED", "PENDING")

# A payment may be dated at most this many days after its file landed.
FUTURE_TOLERANCE_DAYS = 1


def rule_columns(
    is_corrupt: Column,
    transaction_id: Column,
    customer_id: Column,
    merchant_id: Column,
    amount: Column,
    event_ts: Column,
    status: Column,
    ingested_at: Column,
) -> list[tuple[str, Column]]:
    """(code, failed?) for each rule; rules after the first apply only to readable rows."""
    malformed = is_corrupt | transaction_id.isNull()
    readable = ~malformed
    return [
        (MALFORMED, malformed),
        (CUSTOMER_NULL, readable & customer_id.isNull()),
        (MERCHANT_NULL, readable & merchant_id.isNull()),
        (AMOUNT_INVALID, readable & (amount.isNull() | (amount <= 0))),
        (EVENT_TS_INVALID, readable & event_ts.isNull()),
        (EVENT_TS_FUTURE, readable & (event_ts > ingested_at + F.make_dt_interval(F.lit(FUTURE_TOLERANCE_DAYS)))),
        (STATUS_INVALID, readable & (status.isNull() | ~status.isin(*VALID_STATUSES))),
    ]


def tag_rejections(bronze: DataFrame) -> DataFrame:
    """Add ``amount_clean``, ``event_ts_clean``, ``is_malformed`` and ``rejection_reasons``.

    Drops no row. ``bronze`` has the columns of ``parse_with_rescue``.
    """
    df = bronze.withColumn("amount_clean", amount_value(F.col("amount"))).withColumn(
        "event_ts_clean", event_time_value(F.col("event_ts"))
    )
    rules = rule_columns(
        F.col("is_corrupt"),
        F.col("transaction_id"),
        F.col("customer_id"),
        F.col("merchant_id"),
        F.col("amount_clean"),
        F.col("event_ts_clean"),
        F.col("status"),
        F.col("ingested_at"),
    )
    return df.withColumn("is_malformed", F.col("is_corrupt") | F.col("transaction_id").isNull()).withColumn(
        "rejection_reasons", reason_list(rules)
    )


def reason_list(rules: list[tuple[str, Column]]) -> Column:
    """Codes of the failed rules in rule order; an empty list, never NULL, when all pass.

    Built with ``concat`` of one-element arrays rather than a lambda filter, so
    it stays inside whole-stage code generation.
    """
    return F.concat(*[F.when(failed, F.array(F.lit(code))).otherwise(F.array().cast("array<string>")) for code, failed in rules])


def is_valid() -> Column:
    return F.size("rejection_reasons") == 0


QUARANTINE_COLUMNS = (
    "source_file",
    "line_no",
    "raw_line",
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "status",
    "event_ts",
    "rejection_reasons",
    "ingested_at",
)


def quarantine(tagged: DataFrame) -> DataFrame:
    """Rows with at least one reason, with their raw values; copies all stay."""
    return tagged.filter(F.size("rejection_reasons") > 0).select(*QUARANTINE_COLUMNS)


def expectation_report(tagged: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """Pass and fail counts per rule over every row, all rules present.

    One global aggregate (partial per task, then a single row), unpivoted.
    """
    counts = tagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.array_contains("rejection_reasons", r)).alias(f"f{i}") for i, r in enumerate(rules)],
    )
    stacked = counts.select(
        "n_rows",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(r).alias("rule"), F.col(f"f{i}").alias("n_fail")) for i, r in enumerate(rules)])
        ).alias("r"),
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        (F.col("n_rows") - F.col("r.n_fail")).alias("n_pass"),
        F.col("r.n_fail").alias("n_fail"),
        F.round(
            F.try_divide((F.col("n_rows") - F.col("r.n_fail")).cast("decimal(20,0)"), F.col("n_rows").cast("decimal(20,0)")),
            4,
        )
        .cast("double")
        .alias("pass_rate"),
    )


def tag_unknown_references(tagged: DataFrame, known_keys: DataFrame, key: str, reason: str = UNKNOWN_MERCHANT) -> DataFrame:
    """Opt-in rule: append ``reason`` when a readable row's non-NULL ``key`` is not in ``known_keys``.

    ``known_keys`` is reduced to its distinct keys first, so the left join adds
    no row; Spark broadcasts it when its measured size allows and otherwise
    shuffles both sides (adaptive execution splits a hot key).
    """
    keys = known_keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    joined = tagged.join(keys, on=key, how="left")
    unknown = (~F.col("is_malformed")) & F.col(key).isNotNull() & F.col("_known").isNull()
    return joined.withColumn(
        "rejection_reasons",
        F.when(unknown, F.array_append("rejection_reasons", F.lit(reason))).otherwise(F.col("rejection_reasons")),
    ).drop("_known")
