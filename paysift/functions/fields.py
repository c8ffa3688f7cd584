"""Field text of a JSON Lines payment record.

A line counts as a record when it parses as one JSON object. Each top-level
field then has a *field text*: a string's content, a number's literal,
``true``/``false``, or the JSON text of a nested value; JSON ``null`` and an
absent field give NULL. Parsing goes through ``from_json`` into a
``map<string,string>``, so it never fails on a bad line and never depends on
an inferred schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payment fields that have their own columns, in feed order.
PAYMENT_FIELDS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "currency",
    "channel",
    "status",
    "event_ts",
    "device_os",
)

FIELD_MAP = "map<string,string>"


# Closes the list that a line is put into; no feed writes it.
END_MARK = "\u241e"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(line: Column, value_type: str) -> Column:
    """The top-level fields of a line as a map, or NULL when the line is not one JSON object in strict syntax.

    Parsers stop after the first complete value. The line is therefore read as
    the first item of a list that a mark closes: anything after the object
    breaks the list or moves the mark. One pass gives both the verdict and the
    fields. Of a repeated field the last value counts.
    """
    listed = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END_MARK}":0}}]')), f"array<map<string,{value_type}>>", STRICT)
    # Filtering a list of one evaluates the parser once, however often its result is used.
    whole = F.filter(F.array(listed), lambda x: (F.size(x) == 2) & F.map_contains_key(F.get(x, 1), F.lit(END_MARK)))
    return F.get(F.transform(whole, lambda x: last_values(F.get(x, 0))), 0)


def last_values(fields: Column) -> Column:
    """The map with each name once, under its last value; the parser keeps every repetition."""
    names, n = F.map_keys(fields), F.size(fields)
    last = F.filter(F.map_entries(fields), lambda entry, i: F.array_position(F.reverse(names), entry["key"]) == n - i)
    return F.when(F.size(F.array_distinct(names)) == n, fields).otherwise(F.map_from_entries(last))


def parse_fields(line: Column) -> Column:
    """Top-level fields of a line as ``map<string,string>``; NULL when the line is not one object."""
    return parse_object(line, "string")


def field_text(fields: Column, name: str) -> Column:
    """Text of one field, NULL when absent or JSON null (exact, case-sensitive name)."""
    return F.try_element_at(fields, F.lit(name))


def extra_fields(fields: Column, known=PAYMENT_FIELDS) -> Column:
    """The fields without a column of their own; empty for a corrupt line."""
    known_arr = F.array(*[F.lit(k) for k in known])
    return F.coalesce(
        F.map_filter(fields, lambda k, v: ~F.array_contains(known_arr, k)),
        F.create_map().cast(FIELD_MAP),
    )
