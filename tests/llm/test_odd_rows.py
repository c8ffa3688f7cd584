"""Every operator and pipeline stage on odd rows: nulls, empty and long texts, repeats, clashing columns, no rows."""

import os

import pytest
from paysift.llm import exact_dedup, language, licenses, line_dedup, mixing, near_duplicates, pieces, quality, secret_scan, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, doc string, size long, likely boolean, region long"
LINE = "the same line in several documents"
#: Made-up texts for the tests, none of them real.
TEXTS = [None, "", " \n\t ", "123 456", "one", LINE, f"{LINE}\nand one more line here", f"  {LINE.upper()} ", "x" * 200_000, " ".join(f"word{i}" for i in range(30_000)), "é\n\n\né ß 🙂", LINE]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


OPERATORS = {
    "near duplicates": near_duplicates.near_duplicate_classes,
    "secrets": lambda d: secret_scan.scan_blobs(d)[0],
    "exact duplicates": exact_dedup.exact_duplicates,
    "language": lambda d: language.predict_languages(d, language.fit_languages(d)),
    "pieces": lambda d: pieces.encode_documents(d, model()),
    "quality": lambda d: quality.apply_policy(quality.quality_ledger(d)),
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.fit_lexicon(d, d.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))),
    "licences": licenses.find_licenses,
    "shared lines": line_dedup.drop_shared_lines,
}


def odd(spark, n=len(TEXTS)):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "a", None, 7, "k", "d", 5, None, 1) for i, t in enumerate(TEXTS)][:n]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators(spark, name):
    assert sorted(r.doc_id for r in OPERATORS[name](odd(spark)).collect()) == list(range(len(TEXTS)))
    assert OPERATORS[name](odd(spark, 0)).collect() == []
    no_id = odd(spark, 8).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "* EXCEPT (doc_id)")
    repeated = odd(spark, 8).union(odd(spark, 8)).union(no_id)
    assert OPERATORS[name](repeated).count() >= 16


def test_mix(spark):
    found = {r.doc_id: r for r in mixing.mix_report(odd(spark)).collect()}
    assert sorted(found) == list(range(len(TEXTS))) and all(0 <= r.taken <= 3 * r.size for r in found.values())
    assert mixing.mix_report(odd(spark, 0)).collect() == []


def test_values(spark):
    docs = odd(spark)
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept[0] is None and kept[5] == LINE and kept[6] == "and one more line here" and kept[7] == kept[11] == ""
    assert {r.doc_id for r in near_duplicates.one_of_each_class(docs).collect()} == set(range(len(TEXTS))) - {7, 11}
    back = pieces.decode_documents(pieces.encode_documents(docs, model()), model())
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_ledger_spares_known_texts(spark):
    # The credentials are made up for the test.
    docs = spark.createDataFrame([(1, "password = abcdefgh1"), (2, "password = abcdefgh1"), (3, "nothing")], "doc_id long, text string")
    found, ledger = secret_scan.scan_blobs(docs)
    assert ledger.count() == 2 and found.filter("size(findings) = 1").count() == 2
    again, new = secret_scan.scan_blobs(docs.union(spark.createDataFrame([(4, "token: 12345678")], docs.schema)), ledger)
    assert new.count() == 1 and again.filter("size(findings) = 1").count() == 3


def test_licence_expressions():
    assert licenses.parse_expression("MIT OR (Apache-2.0 AND GPL-2.0 WITH Classpath) and so on") == ["MIT", "Apache-2.0", "GPL-2.0", "Classpath", "with", "and", "so", "and", "or"]
    mixed = licenses.parse_expression("MIT OR (Apache-2.0 AND GPL-2.0 WITH Classpath)")
    assert licenses.evaluate(mixed, {"mit"}) == ({"mit", "apache-2.0", "gpl-2.0 with classpath"}, True)
    assert not licenses.evaluate(mixed, {"apache-2.0", "gpl-2.0"})[1]
    found = licenses.scan_licenses(b"SPDX-License-Identifier: MIT OR Apache-2.0\nCC-BY cc by")
    assert found["labels"] == ["apache-2.0", "cc-by", "mit"] and found["places"] == [8, 10]
    assert found["counted_labels"] == ["cc-by"] and licenses.scan_licenses(b"SPDX-License-Identifier: GPL")["counted_labels"] == []


def test_disguised_insults_and_harmless_phrases():
    lexicon = toxicity.Lexicon({"idiot": 3.0, "trash": 3.0}, slope=4.0, intercept=-4.0)
    assert lexicon.score("you 1d10t") > 0.3 > lexicon.score("put it in the trash can")
    assert lexicon.score("you trash cannot speak") > 0.3
