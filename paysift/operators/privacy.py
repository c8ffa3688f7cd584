"""Role-based masking of customer personal data."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("admin", "support", "analyst")

# Every digit that still has at least two digits after it.
_MASKED_DIGIT = r"\d(?=(?:\D*\d){2})"


def mask_name(name: Column) -> Column:
    """First character followed by ``***``."""
    return F.concat(F.substring(name, 1, 1), F.lit("***"))


def mask_phone(phone: Column) -> Column:
    """Every digit except the last two replaced by ``X``; other characters kept."""
    return F.regexp_replace(phone, _MASKED_DIGIT, "X")


def tokenize(value: Column, salt: str) -> Column:
    """Opaque token: equal for equal text within one salt, revealing nothing."""
    return F.sha2(F.concat(F.lit(salt), F.lit("\u0000"), value), 256)


def mask_pii(df: DataFrame, role: str, columns=("full_name", "phone"), salt: str | None = None) -> DataFrame:
    """Mask ``full_name`` and ``phone`` for ``role``; NULL stays NULL in every role.

    ``analyst`` tokens use a salt drawn once per call unless one is given, so
    they can be joined within a run but not across runs.
    """
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")
    name_col, phone_col = columns
    if role == "admin":
        return df
    if role == "support":
        return df.withColumn(name_col, mask_name(F.col(name_col))).withColumn(phone_col, mask_phone(F.col(phone_col)))
    salt = salt or uuid.uuid4().hex
    return df.withColumn(name_col, tokenize(F.col(name_col), salt)).withColumn(phone_col, tokenize(F.col(phone_col), salt))
