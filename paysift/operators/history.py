"""Versioned customer history (slowly changing dimension, type 2) from a change log.

The change log carries one full row image per event and only ``seq`` orders
events of one customer. The history is rebuilt with two window passes over
the same key partitioning (one shuffle):

1. order each customer's distinct events by ``seq``, then insert < update <
   delete, then the attributes (NULLs first), ``changed_at`` and file;
2. drop a non-delete whose attributes equal (NULL-safe) the previous event's,
   unless that one is a delete, and drop a delete that follows a delete or
   opens the list; comparing with the previous event is the same as
   comparing with the previous *kept* event, since a dropped event always
   repeats the state before it;
3. every kept non-delete opens a version ``[start_seq, end_seq)`` ending at
   the next kept event; ``valid_from`` is the running maximum of
   ``changed_at`` (stale events are stamped early), ``valid_to`` the next
   kept event's ``valid_from``;
4. deletes close a version and open none.

Those windows hold the events of one key in one task, sorted on disk if need
be; a customer has a handful of changes. The same plan serves every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = ("full_name", "phone", "city", "kyc_level", "status", "created_at")

HISTORY_COLUMNS = (
    "customer_id",
    *CUSTOMER_ATTRIBUTES,
    "start_seq",
    "end_seq",
    "valid_from",
    "valid_to",
)

# Order of operations that share a sequence number.
OP_ORDER = ("INSERT", "UPDATE", "DELETE")


def op_rank(op: Column) -> Column:
    rank = F.lit(1)
    for i, name in reversed(list(enumerate(OP_ORDER))):
        rank = F.when(op == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def event_order(sequence_by: str = "seq", attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> list[Column]:
    """Total order of one key's events."""
    return [
        F.col(sequence_by).asc(),
        op_rank(F.col("op")).asc(),
        *[F.col(a).asc_nulls_first() for a in attributes],
        F.col("changed_at").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        F.col("landed_at").asc_nulls_first(),
    ]


def annotate_events(
    changes: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    sequence_by: str = "seq",
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    delete_op: str = "DELETE",
    merge_copies: bool = True,
) -> DataFrame:
    """Events with ``is_delete``, the ``kept`` decision and ``drop_reason``.

    With ``merge_copies`` exact copies are first merged into one event with
    ``n_copies`` (an extra shuffle). Without it they stay separate; since the
    order covers every column, copies are adjacent and all but the first are
    dropped, so the kept events are the same.
    """
    if merge_copies:
        events = changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    else:
        events = changes
    w = Window.partitionBy(*keys).orderBy(*event_order(sequence_by, attributes))
    is_delete = F.col("op") == F.lit(delete_op)
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    prev_delete = F.lag(is_delete).over(w)
    same_as_prev = F.lit(True)
    for a in attributes:
        same_as_prev = same_as_prev & F.col(a).eqNullSafe(F.lag(F.col(a)).over(w))
    annotated = events.withColumn("is_delete", is_delete).withColumn(
        "kept",
        F.when(is_delete, prev_exists & ~F.coalesce(prev_delete, F.lit(True))).otherwise(
            ~prev_exists | F.coalesce(prev_delete, F.lit(False)) | ~same_as_prev
        ),
    )
    return annotated.withColumn(
        "drop_reason",
        F.when(F.col("kept"), F.lit(None).cast("string"))
        .when(F.col("is_delete"), F.lit("repeated_delete"))
        .otherwise(F.lit("no_change")),
    )


def scd2_history(
    changes: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    sequence_by: str = "seq",
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    delete_op: str = "DELETE",
) -> DataFrame:
    """Non-overlapping versions per key: attributes plus seq and time bounds (one shuffle)."""
    kept = annotate_events(changes, keys, sequence_by, attributes, delete_op, merge_copies=False).filter("kept")
    w = Window.partitionBy(*keys).orderBy(*event_order(sequence_by, attributes))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounded = (
        kept.withColumn("valid_from", F.max("changed_at").over(running))
        .withColumn("end_seq", F.lead(F.col(sequence_by)).over(w))
    )
    bounded = bounded.withColumn("valid_to", F.lead("valid_from").over(w))
    return bounded.filter(~F.col("is_delete")).select(
        *keys,
        *attributes,
        F.col(sequence_by).alias("start_seq"),
        "end_seq",
        "valid_from",
        "valid_to",
    )


#: Fields of a change record that describe the change, not the customer.
CHANGE_FIELDS = ("customer_id", "op", "seq", "changed_at")


def open_history(records: DataFrame, excluded: Sequence[str] = CHANGE_FIELDS, first: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """The history of change records whose attributes are whatever fields they carry.

    ``records`` has a ``fields`` map per change. All fields but the ``excluded`` ones
    are tracked: an event that gives a field for the first time, or changes it alone,
    opens a version. Where events tie, the ``first`` attributes decide in their order,
    then the others by name. Returns ``customer_id``, the version's bounds and its
    ``attributes`` as a map, so a new field needs no change to the job or the table.
    """

    def field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    known = [*excluded, *first]
    others = F.filter(F.map_entries("fields"), lambda entry: ~entry["key"].isin(*known) & entry["value"].isNotNull())
    changes = records.select(
        field("customer_id").alias("customer_id"),
        field("op").alias("op"),
        field("seq").try_cast("bigint").alias("seq"),
        field("changed_at").try_cast("timestamp").alias("changed_at"),
        *[field(a).alias(f"a_{a}") for a in first],
        F.array_sort(others).alias("others"),
        "source_file",
        F.lit(None).cast("timestamp").alias("landed_at"),
    )
    named = [f"a_{a}" for a in first]
    history = scd2_history(changes, attributes=[*named, "others"])
    pairs = F.array(*[F.struct(F.lit(a).alias("key"), F.col(f"a_{a}").alias("value")) for a in first])
    attributes = F.map_from_entries(F.filter(F.concat(pairs, "others"), lambda entry: entry["value"].isNotNull()))
    return history.select("customer_id", attributes.alias("attributes"), "start_seq", "end_seq", "valid_from", "valid_to")


def widen_attributes(history: DataFrame, first: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """``open_history`` with a column for each attribute: the ``first`` ones, then every other one seen, by name."""
    seen = history.select(F.explode(F.map_keys("attributes")).alias("name")).distinct().orderBy("name").collect()
    names = [*first, *(r["name"] for r in seen if r["name"] not in first)]
    columns = [F.try_element_at("attributes", F.lit(n)).alias(n) for n in names]
    return history.select("customer_id", *columns, "start_seq", "end_seq", "valid_from", "valid_to")


def version_order(history: DataFrame) -> list[Column]:
    """Order of one key's versions.

    ``start_seq`` may repeat; of such versions the one closed first came first,
    then the attributes decide as they do for events.
    """
    ties = [c for c in ("valid_from", "valid_to") if c in history.columns]
    attributes = [c for c in CUSTOMER_ATTRIBUTES if c in history.columns]
    return [
        F.col("start_seq").asc(),
        F.col("end_seq").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ties],
        *[F.col(c).asc_nulls_first() for c in attributes],
    ]


def scd2_current(history: DataFrame) -> DataFrame:
    """Open versions without bounds; deleted keys have none."""
    return history.filter(F.col("end_seq").isNull()).select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("valid_from").alias("current_since")
    )


def cdc_latest_state(
    changes: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    sequence_by: str = "seq",
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    delete_op: str = "DELETE",
) -> DataFrame:
    """Latest event per key by the history's order, without building history.

    A ``max`` over an ordered struct, so the map side keeps one row per key.
    """
    order_struct = F.struct(
        F.col(sequence_by).alias("k0"),
        op_rank(F.col("op")).alias("k1"),
        *[F.col(a).alias(f"a{i}") for i, a in enumerate(attributes)],
        F.col("changed_at").alias("k2"),
        F.col("source_file").alias("k3"),
        F.col("landed_at").alias("k4"),
        F.col("op").alias("op"),
    )
    latest = changes.groupBy(*keys).agg(F.max(order_struct).alias("_last"))
    return latest.filter(F.col("_last.op") != F.lit(delete_op)).select(
        *keys,
        *[F.col(f"_last.a{i}").alias(a) for i, a in enumerate(attributes)],
        F.col("_last.k0").alias("last_seq"),
    )


def scd2_violations(history: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Keys whose versions overlap (by seq) or that have several open versions."""
    w = Window.partitionBy(*keys).orderBy(*version_order(history))
    nxt = F.lead("start_seq").over(w)
    overlap = nxt.isNotNull() & (F.col("end_seq").isNull() | (nxt < F.col("end_seq")))
    flagged = history.withColumn("_overlap", overlap)
    agg = flagged.groupBy(*keys).agg(
        F.count_if("_overlap").alias("n_overlaps"),
        F.count_if(F.col("end_seq").isNull()).alias("n_open"),
    )
    return agg.filter((F.col("n_overlaps") > 0) | (F.col("n_open") > 1))


def moved_versions(history: DataFrame, column: str = "city") -> DataFrame:
    """Consecutive versions of one key whose ``column`` differs (NULL-safe, exact)."""
    w = Window.partitionBy("customer_id").orderBy(*version_order(history))
    prev = F.lag(column).over(w)
    has_prev = F.lag("start_seq").over(w).isNotNull()
    return (
        history.withColumn("_prev", prev)
        .withColumn("_has_prev", has_prev)
        .filter(F.col("_has_prev") & ~F.col(column).eqNullSafe(F.col("_prev")))
        .select(
            "customer_id",
            F.col("start_seq").alias("moved_seq"),
            F.col("_prev").alias(f"from_{column}"),
            F.col(column).alias(f"to_{column}"),
            F.col("valid_from").alias("moved_at"),
        )
    )


def as_of(history: DataFrame, at) -> DataFrame:
    """The version valid at instant ``at`` per key; empty intervals match nothing."""
    ts = F.lit(at).cast("timestamp")
    valid = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    return history.filter(valid).select("customer_id", *CUSTOMER_ATTRIBUTES, "start_seq")
