"""The jobs over ``documents`` against plain Python versions of what they return."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from paysift.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.documents(spark, folder).select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    found = df.collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def classes(sets, percent):
    """Smallest reachable identifier per identifier, from all pairs that share a shingle."""
    holders, root = defaultdict(list), {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    pairs = Counter((a, b) for ids in holders.values() for k, a in enumerate(ids) for b in ids[k + 1 :])
    for (a, b), common in pairs.items():
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}


def shingles(text, width):
    words = WORD.findall(text.translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups(spark, folder, texts):
    sets = {i: shingles(t, 3) for i, t in sorted(texts.items())}
    expected = {i: (len(sets[i]), c) for i, c in classes(sets, 90).items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows(jobs.near_duplicate_groups(spark, folder)).items()} == expected


def test_near_duplicates_of_four_fifths(spark, folder, texts):
    from paysift.llm.near_duplicates import near_duplicate_classes

    sets = {i: shingles(t, 5) for i, t in sorted(texts.items())}
    assert {i: r.component_id for i, r in rows(near_duplicate_classes(jobs.documents(spark, folder))).items()} == classes(sets, 80)


def test_secret_spans(spark, folder, texts):
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    found = rows(jobs.secret_spans(spark, folder))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(t) if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        kinds = Counter(s[2] for s in spans)
        base = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
        r = found[i]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (kinds["assign"], kinds["access"], kinds["hex"], sha(base))
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))


def test_exact_duplicate_groups(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t.translate(LOWER)].append(i)
    expected = {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in rows(jobs.exact_duplicate_groups(spark, folder)).items()} == expected


def test_document_languages(spark, folder, texts):
    found = rows(jobs.document_languages(spark, folder))
    assert found.keys() == texts.keys()
    langs = {r.doc_id: r.lang for r in jobs.documents(spark, folder).select("doc_id", "lang").collect()}
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i]))
    held = [i for i, r in found.items() if r.held_out and langs[i] and r.lang_pred != "und"]
    assert sum(found[i].lang_pred == langs[i] for i in held) >= 0.97 * len(held)


def test_quality_verdicts(spark, folder, texts):
    found = rows(jobs.quality_verdicts(spark, folder))
    for i, t in texts.items():
        words = WORD.findall(t)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = found[i]
        expected = (len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_document_toxicity(spark, folder, texts):
    found = rows(jobs.document_toxicity(spark, folder))
    assert found.keys() == texts.keys()
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    right = Counter()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.held_out and toxic.get(i) is not None:
            right[toxic[i], r.predicted] += 1
    assert right[0, 1] <= 0.05 * (right[0, 0] + right[0, 1])
    assert right[1, 1] >= 0.5 * (right[1, 0] + right[1, 1]) > 0  # some 40 toxic documents to learn from


def test_toxicity_with_enough_labels(spark, data_dir):
    """Of the held-out toxic documents nearly all are found, and nearly no clean one is marked."""
    found = jobs.document_toxicity(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    recall, alarms = found.join(labels, "doc_id").selectExpr("avg(IF(toxic = 1, predicted, NULL))", "avg(IF(toxic = 0, predicted, NULL))").first()
    assert recall >= 0.9 and alarms <= 0.02


def test_source_mix(spark, folder, texts):
    docs = {r.doc_id: r.source for r in jobs.documents(spark, folder).select("doc_id", "source").collect()}
    found = rows(jobs.source_mix(spark, folder))
    assert found.keys() == texts.keys()
    size, taken = Counter(), Counter()
    for i, t in texts.items():
        assert found[i].size == len(WORD.findall(t)) and found[i].taken <= 3 * found[i].size
        size[docs[i]] += found[i].size
        taken[docs[i]] += found[i].taken
    targets = {docs[i]: r.target for i, r in found.items()}
    assert all(r.source_size == size[docs[i]] for i, r in found.items())
    assert abs(sum(targets.values()) - sum(size.values())) < 1
    assert all(targets[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 128 for s in size)
    order = sorted(size, key=lambda s: (s is None, s or ""))
    free = [targets[s] / w for s, w in zip(order, [1, 2, 3] * len(order)) if targets[s] < 3 * size[s] - 1e-6]
    assert max(free) - min(free) < 1e-6 * max(free)


def test_license_labels(spark, folder, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    found = rows(jobs.license_labels(spark, folder))
    for i, t in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        r, labels = found[i], sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(labels))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(labels) <= set(r.labels.split(",")) and r.labels.split(",") == sorted(set(r.labels.split(","))) and 0 <= r.score <= 1


def test_shared_line_report(spark, folder, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owners = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            if len(key(line)) >= 10:
                owners.setdefault(key(line), i)
    expected = {}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if owners.get(key(x), i) == i]
        expected[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert {i: (r.n_lines, r.n_dropped, r.kept_sha256) for i, r in rows(jobs.shared_line_report(spark, folder)).items()} == expected


def test_encoded_documents(spark, folder, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    import os

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows(jobs.encoded_documents(spark, folder))
    assert {i: list(r.pieces) for i, r in found.items()} == {i: model.encode(t) for i, t in texts.items()}
    assert {i: r.decoded_sha256 for i, r in found.items()} == {i: sha(model.decode(model.encode(t))) for i, t in texts.items()}


def test_regions_too_large_for_a_task_are_cut_again(spark, folder, texts):
    from paysift.llm.near_duplicates import near_duplicate_classes

    found = near_duplicate_classes(jobs.documents(spark, folder), width=3, percent=90, region_shingles=1000)
    sets = {i: shingles(t, 3) for i, t in sorted(texts.items())}
    assert {i: r.component_id for i, r in rows(found).items()} == classes(sets, 90)
