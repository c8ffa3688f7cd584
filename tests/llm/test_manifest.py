"""The Merkle manifest against a plain version that hashes each tree level by level."""

import hashlib

import pytest

from paysift.llm import jobs, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received long, root string, node string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def up(nodes):
    """The root of ``nodes`` and, per node, its path as (siblings before, siblings after)."""
    groups, found = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for j in range(i, min(i + 2, len(nodes))):
                for leaf in groups[j]:
                    found[leaf].append((nodes[i:j], nodes[j + 1 : i + 2]))
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], found


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, record(*r[:5]))):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    below = {n: up([record(*r[:5]) for r in trees[n]]) for n in names}
    root, above = up([below[n][0] for n in names])
    out = []
    for k, name in enumerate(names):
        for row, path in zip(trees[name], below[name][1]):
            path = path + above[k]
            node = record(*row[:3], row[5], row[4])
            for before, after in path:
                node = h(*before, node, *after)
            out.append((row[0], record(*row[:5]), below[name][0], root, h(*(s for a, b in path for s in a + b)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_plain_version(spark, levels):
    rows = [(i, None if i % 5 == 0 else "src", ("en", "de", None, "é", "")[i % 16 % 5], None if i % 11 == 0 else i, ("", None, "text é")[i % 3], None if i % 11 == 0 else i + (i % 7 == 0), "x", "y") for i in range(77)]
    rows += [rows[3], rows[3], (None, None, None, None, None, None, None, None), (None, "a", "en", 1, "b", 2, None, None), (2**60 + 1, "a", "zz", 1, "b", 1, None, None)]
    found = jobs.manifest_report(spark.createDataFrame(rows, SCHEMA).repartition(5), {"n_chars": "received"}, levels).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_none(spark):
    row = (1, "s", "en", 4, "text", 4, None, None)
    (only,) = manifest.merkle_manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root == record(*row[:5]) and only.proof == [] and only.verified
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
