"""Quality rules as a ledger of bit masks.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule; a policy is a named, versioned mask of the rules
that count. Changing a policy, or asking what each rule alone removes, is then
arithmetic on the stored bits and never touches the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"

#: Name of each rule and the SQL condition under which a document fails it; a rule's place is its bit.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * word_chars",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 25 * n_words)",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of the rules that remove a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base-1", ("too_short", "repetitive"))
STANDARD = Policy("standard-1", tuple(RULES))


def ordered_windows(windows: str) -> Column:
    """(hash, place) of each 3-word window, sorted; null where no window repeats."""
    return F.expr(
        f"CASE WHEN size(array_distinct({windows})) < size({windows}) "
        f"THEN array_sort(transform({windows}, (h, i) -> struct(h AS h, i AS i))) END"
    )


def repeated_words(ordered: str) -> Column:
    """Words inside a 3-word window that the text holds at least twice.

    In the sorted windows equal ones are neighbours; the places of those that
    have one, in text order, cover three words each, less what overlaps the
    place before.
    """
    places = F.expr(
        f"""array_sort(transform(
            filter({ordered}, (x, i) -> x.h = get({ordered}, i - 1).h OR x.h = get({ordered}, i + 1).h), x -> x.i))"""
    )
    covered = F.aggregate(
        places,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.col(ordered).isNull(), F.lit(0).cast("long")).otherwise(covered)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, a bit per failed rule of ``RULES``.

    Words are runs without ASCII white space. A null or empty text has no words
    and one line, and so fails ``too_short`` only. Each row is measured by
    itself, so repeated rows get equal results.
    """
    hashed = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.filter(F.split("text", BLANKS), lambda w: w != ""))
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("full_lines"),
            F.expr(
                "CASE WHEN size(words) < 3 THEN array() ELSE "
                "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])) END"
            ).alias("windows"),
        )
    )
    measured = hashed.withColumn("ordered", ordered_windows("windows")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("ordered").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``kept`` and the ``policy`` version that decided it."""
    return ledger.withColumns({"kept": F.col("failed").bitwiseAND(policy.mask) == 0, "policy": F.lit(policy.version)})


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it removes.

    The ledger is first counted per distinct mask, of which there are at most
    two to the number of rules.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(policy.mask).alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.map_from_arrays(F.array(*[F.lit(r) for r in policy.rules]), F.array(*[F.lit(Policy("", (r,)).mask) for r in policy.rules])))
    return (
        masks.select("mask", "n", rules.alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )
