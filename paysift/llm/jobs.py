"""The text operators applied to the ``documents`` table of a folder.

Each job reads the whole table and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import exact_dedup, language, language_model, licenses, line_dedup, manifest, mixing, near_duplicates, pieces, quality, repetition, secret_scan, toxicity
from paysift.llm.common import short_batches


def documents(spark: SparkSession, folder: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_of(n_folds: int) -> Column:
    """Fold of a document, from the CRC of its identifier written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 90% of their 3-word shingles."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder), width=3, percent=90)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each common kind."""
    found, _ = secret_scan.scan_blobs(documents(spark, folder))
    base = ("assign", "access", "hex")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(findings, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in base],
        F.sha2(written(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text and which of them stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document; a third of the documents is held out of training."""
    docs = documents(spark, folder)
    model = language.fit_languages(docs.filter(fold_of(3) != 1))
    return language.predict_languages(docs, model).select("doc_id", (fold_of(3) == 1).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece identifiers per document, with the digest of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return pieces.encode_and_decode(documents(spark, folder), f.read())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements per document and whether it passes the base rules and the standard policy."""
    ledger = quality.quality_ledger(documents(spark, folder))
    return quality.apply_policy(ledger).withColumn("base_failed", F.col("failed").bitwiseAND(quality.BASE.mask) != 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document; a quarter of the documents is held out of training."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(fold_of(4) != 2)
    lexicon = toxicity.fit_lexicon(docs, labels)
    scores = toxicity.toxicity_scores(docs, lexicon)
    return scores.select("doc_id", (fold_of(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_report(documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels per document and where the common notices stand."""
    found = licenses.find_licenses(documents(spark, folder))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("counted_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expressions",
    )


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many go as shared ones, and the digest of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def manifest_report(docs: DataFrame, received: dict[str, str], height: int = manifest.BLOCK_LEVELS) -> DataFrame:
    """The Merkle manifest of ``docs`` with a digest of each proof, and which records arrived unchanged."""
    proved = manifest.merkle_manifest(docs, received, height=height)
    proof = F.sha2(F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), ""), 256)
    return proved.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs, the one with the most periods, and the digest of the text without repeats."""
    most = "aggregate(runs, get(runs, 0), (best, run) -> IF(run.length * best.period > best.length * run.period, run, best))"
    found = repetition.periodic_runs(docs).withColumn("most", F.expr(most))
    written = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model learned from six sevenths of them."""
    docs = documents(spark, folder).withColumn("teaches", fold_of(7) != 2)
    return language_model.text_probabilities(docs).withColumn("held_out", fold_of(7) == 2)
