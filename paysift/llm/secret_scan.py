"""Secret scans through a ledger of blobs.

Texts are addressed by their SHA-256, so however many paths and versions hold
one text, it is one blob. The ledger stores which blob was scanned under which
version of the rules and what was found; a scan reads only blobs that the ledger
lacks for the current rules, then joins the findings back to every path. A new
version of the rules scans everything again, a new version of a few files only
those.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import absent_from, per_batch, settled

#: Kind, pattern, and the least length of the pattern's last group (or of the whole match).
RULES = [
    ("assign", r"(?ai:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 8),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]{32,}", 32),
    ("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 1),
    ("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 1),
    ("host_token", r"\b(?:gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})", 1),
]
RULES_VERSION = "2"
LEDGER = "blob string, rules string, findings array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, by start, then in the order of ``RULES``."""
    found = []
    for order, (kind, pattern, least) in enumerate(RULES):
        for m in re.finditer(pattern, text):
            if len(m[m.re.groups]) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_blobs(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan what the ledger lacks; return findings per path and the new ledger rows.

    ``versions`` has ``doc_id`` (the path or version) and ``text``; a null text
    counts as empty. The first result has ``doc_id``, ``blob`` and ``findings``,
    one row per row of ``versions``; the second, to be appended to the ledger,
    has the columns of ``LEDGER``.
    """
    spark = versions.sparkSession
    ledger = spark.createDataFrame([], LEDGER) if ledger is None else ledger
    known = ledger.filter(F.col("rules") == RULES_VERSION).select("blob", "findings")
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paths = settled(texts.select("doc_id", F.sha2("text", 256).alias("blob")))
    unseen = paths.join(known, "blob", "left_anti").groupBy("blob").agg(F.min("doc_id").alias("doc_id")).select("doc_id")

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch["text"].to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch["blob"], pa.array(found, kind)], ["blob", "findings"])

    others = settled(paths.join(unseen, "doc_id", "left_anti").select("doc_id"))
    to_scan = absent_from(texts, "doc_id", others).select(F.sha2("text", 256).alias("blob"), "text")
    scanned = settled(to_scan.mapInArrow(per_batch(scan), "blob string, findings array<struct<kind:string,start:int,end:int>>").dropDuplicates(["blob"]))
    findings = known.unionByName(scanned).filter(F.size("findings") > 0)
    per_path = paths.join(findings, "blob", "left").withColumn("findings", F.coalesce("findings", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return per_path.select("doc_id", "blob", "findings"), scanned.select("blob", F.lit(RULES_VERSION).alias("rules"), "findings")
