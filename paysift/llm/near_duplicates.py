"""Near duplicates: an exact join in the metric space of Jaccard distances.

Most documents have no partner, which a part of their shingles proves: the
smallest hashes of two similar sets largely agree (``shingles.leading``), so a
document most of whose smallest hashes occur nowhere else takes no part in the
join. Among those left, larger parts and then the whole sets are tested likewise.

Unlike texts all lie at a distance close to 1 from each other, so regions around
pivot documents alone would each have to hold a copy of nearly everything.
The space is therefore first cut into regions so small in one part of it that
no other point fits within the radius (``shingles.region_keys``); documents
close to a border are replicated to both sides. Every linked pair shares a region.

A region is then joined around pivots. A distributed join measures all its
documents against the first pivot; those within the radius link to it. By the
triangle inequality two others can only link when their distances to the pivot
differ by no more than the radius, which settles most regions. In the rest each
document outside becomes a pivot for that window of the region alone, in one
task; a region too large for that is cut again by other cells first.

Each region returns a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import absent_from, likely_in, per_batch, settled, texts_of, type_of
from paysift.llm.components import connected_components
from paysift.llm.shingles import leading, region_keys, set_key, shingle_set

#: Shingles of all members together up to which one task joins a region.
REGION_SHINGLES = 1_000_000
#: Columns that equal shingle sets, and no others, have in common.
SET_KEY = ["n_shingles", "key_a", "key_b"]


def join_region(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly what the pairs of ``percent`` similarity or more connect."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.concatenate(sets)
    root = np.arange(len(sets))
    radius = 1 - percent / 100 + 1e-9
    links: list[tuple[int, int]] = []

    def measure(pivot: int, others: np.ndarray) -> np.ndarray:
        """Distances from a pivot; links and merges what lies within the radius."""
        of = sets[pivot]
        picked = joined if len(others) == len(sets) else np.concatenate([sets[i] for i in others])
        ends = np.cumsum(sizes[others])
        hits = np.concatenate([[0], np.cumsum(of[np.minimum(np.searchsorted(of, picked), len(of) - 1)] == picked)])
        common = hits[ends] - hits[ends - sizes[others]]
        union = sizes[pivot] + sizes[others] - common
        for other in others[100 * common >= percent * union]:
            if root[other] != root[pivot]:
                links.append((pivot, int(other)))
                root[root == root[other]] = root[pivot]
        return 1 - common / union

    distance = measure(0, np.arange(len(sets)))
    for pivot in np.flatnonzero(root != root[0]):
        window = np.flatnonzero((root != root[pivot]) & (np.abs(distance - distance[pivot]) <= radius))
        window = window[(100 * sizes[window] >= percent * sizes[pivot]) & (percent * sizes[window] <= 100 * sizes[pivot])]
        if len(window):
            measure(pivot, window)
    return links


def without_equal_sets(facts: DataFrame, equal: DataFrame) -> DataFrame:
    """The rows of ``facts`` with shingles whose document is the ``first_id`` of its set in ``equal``.

    Only rows that may be copies are shuffled with their hashes; the others stay where they are.
    """
    named = facts.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = settled(named.join(equal, SET_KEY).filter("doc_id <> first_id").select("row"))
    return absent_from(named, "row", copies)


def with_possible_partners(sets: DataFrame) -> DataFrame:
    """``doc_id`` of the ``sets`` that have at least ``least_shared`` of their ``hashes`` in common with others.

    Only hashes that occur once are traced back to their ``row``, so a hash in very
    many documents is just one counter.
    """
    hashes = sets.select("row", F.explode("hashes").alias("hash"))
    once = hashes.groupBy("hash").agg(F.count("*").alias("n"), F.min("row").alias("row")).filter("n = 1")
    alone = once.groupBy("row").agg(F.count("*").alias("n_alone"))
    counted = sets.select("row", "doc_id", F.size("hashes").alias("n_hashes"), "least_shared").join(alone, "row", "left")
    return settled(counted.filter("n_hashes - coalesce(n_alone, 0) >= least_shared").select("doc_id"))


def near_duplicate_links(docs: DataFrame, active: DataFrame, width: int, percent: int, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Links ``a``, ``b`` between the ``active`` documents, enough to connect every class; their shingle sets differ."""
    id_type = type_of(docs, "doc_id")

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t, width).view(np.int64) for t in texts_of(batch)]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    def regions(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [region_keys(s.values.to_numpy().view(np.uint64), percent) for s in batch["shingles"]]
        keys, least = pa.array([k for k, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())
        return pa.RecordBatch.from_arrays([batch["doc_id"], keys, least], ["doc_id", "regions", "least_shared"])

    texts = likely_in(docs.select("doc_id", "text"), "doc_id", active).join(active.distinct().hint("shuffle_hash"), "doc_id")
    sets = texts.dropDuplicates(["doc_id"]).mapInArrow(per_batch(shingles), f"doc_id {id_type}, shingles array<long>")
    sets = settled(sets.filter("size(shingles) > 0").withColumn("row", F.monotonically_increasing_id()))
    # The same test on a larger part, then on whole sets: each among fewer documents than the one before.
    stored, size = sets, F.size("shingles")
    fewest = F.ceil(size * percent / 100)
    for excess in (1, 100):

        def beyond(of):
            return F.floor(of * (100 - percent) * excess / 100) + 1

        shown = F.slice("shingles", 1, (size - fewest + beyond(size)).cast("int")).alias("hashes")
        kept = with_possible_partners(sets.select("row", "doc_id", shown, F.least(beyond(fewest), fewest).alias("least_shared")))
        sets = likely_in(stored, "doc_id", kept)
    sets = sets.select("doc_id", "shingles")
    placed = settled(sets.mapInArrow(per_batch(regions), f"doc_id {id_type}, regions array<long>, least_shared long"))
    members = placed.select("doc_id", "least_shared", F.explode("regions").alias("region"))
    shared = settled(members.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1").select("region"))
    members = likely_in(members, "region", shared).join(shared, "region").withColumn("n_shared", F.count("*").over(Window.partitionBy("doc_id")))
    sizes = sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"))
    members = settled(members.filter("n_shared >= least_shared").select("region", "doc_id").join(sizes, "doc_id"))

    def join_regions(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = [], []
        for row in range(batch.num_rows):
            region = batch["members"][row].values
            lists = region.field("shingles")
            order = np.argsort([len(x) for x in lists], kind="stable")
            flat, ends = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            found = join_region([flat[ends[i] : ends[i + 1]] for i in order], percent)
            ids = region.field("doc_id").take(pa.array(order))
            a += [ids[i].as_py() for i, _ in found]
            b += [ids[j].as_py() for _, j in found]
        return pa.RecordBatch.from_arrays([pa.array(a, batch["members"].type.value_type.field("doc_id").type), pa.array(b, batch["members"].type.value_type.field("doc_id").type)], ["a", "b"])

    def joined(groups: DataFrame) -> DataFrame:
        """Links within groups small enough for a task; ``groups`` has ``group`` and ``doc_id``."""
        whole = groups.join(sets, "doc_id").groupBy("group").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))
        return whole.select("members").mapInArrow(per_batch(join_regions), f"a {id_type}, b {id_type}")

    links, seed = None, 0
    while True:
        found, members = measured_regions(members, sets, percent)
        links = found if links is None else links.union(found)
        regions = settled(distinct_regions(members))
        members = members.join(regions, "region")
        # Regions of one family of texts overlap; joined as a whole, each set is sent only once.
        families = connected_components(members.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")))
        members = settled(members.join(families.withColumnRenamed("id", "doc_id"), "doc_id"))
        sizes = members.select("component", "doc_id", "n_shingles").distinct().groupBy("component").agg(F.sum("n_shingles").alias("family_weight"))
        members = members.join(sizes, "component")
        family, region = F.col("family_weight") <= region_shingles, F.col("weight") <= region_shingles
        links = links.union(joined(members.filter(family).select(F.col("component").alias("group"), "doc_id").distinct()))
        links = links.union(joined(members.filter(~family & region).select(F.col("region").alias("group"), "doc_id")))
        large = members.filter(~family & ~region)
        if large.isEmpty():
            return links
        seed += 1
        members = cut_regions(large, sets, percent, seed)


def distinct_regions(members: DataFrame) -> DataFrame:
    """``region``, ``weight`` (shingles) and ``pivot`` of the regions of two or more; one of those with the same members."""
    regions = members.groupBy("region").agg(
        F.count("*").alias("n"),
        F.sum("n_shingles").alias("weight"),
        F.min("doc_id").alias("pivot"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"),
    )
    return regions.filter("n > 1").groupBy("n", "weight", "pivot", "who").agg(F.min("region").alias("region")).select("region", "weight", "pivot")


def measured_regions(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Measure every region's documents against its pivot; return the links and who still needs comparing.

    These are the documents outside the pivot's radius, and those inside that
    could by the triangle inequality reach one of them.
    """
    placed = settled(members.join(distinct_regions(members).select("region", "pivot"), "region").filter("pivot <> doc_id"))
    pivots = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("of"))
    common = F.size(F.array_intersect("shingles", "of"))
    union = F.size("shingles") + F.size("of") - common
    pairs = placed.select("pivot", "doc_id").distinct().join(pivots, "pivot").join(sets, "doc_id")
    measured = settled(pairs.select("pivot", "doc_id", (100 * common >= percent * union).alias("linked"), (1 - common / union).alias("distance")))
    known = placed.join(measured, ["pivot", "doc_id"])
    outside = known.filter("NOT linked").groupBy("region").agg(F.min("distance").alias("nearest"))
    left = known.join(outside, "region").filter(F.col("distance") >= F.col("nearest") - (1 - percent / 100 + 1e-9))
    links = measured.filter("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    return links, settled(left.select("region", "doc_id", "n_shingles"))


def cut_regions(members: DataFrame, sets: DataFrame, percent: int, seed: int) -> DataFrame:
    """The members of large regions in the smaller regions that another choice of cells cuts them into."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [region_keys(np.array(s, np.int64).view(np.uint64), percent, seed)[0] for s in batch["shingles"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "cells"])

    cells = sets.join(members.select("doc_id").distinct(), "doc_id").mapInArrow(per_batch(cut), f"doc_id {type_of(sets, 'doc_id')}, cells array<long>")
    smaller = members.join(cells, "doc_id").select("doc_id", "n_shingles", "region", F.explode("cells").alias("cell"))
    return settled(smaller.select(F.xxhash64("region", "cell").alias("region"), "doc_id", "n_shingles"))


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Per document the class of near duplicates it belongs to.

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` percent; classes are what links connect.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the class, one row per row of ``docs``. A text shorter than
    ``width`` words is a single shingle; one without words (or null) has none and
    links with nothing. Rows without ``doc_id`` stay alone. Shingles are compared
    by 64-bit hashes.
    """
    id_type = type_of(docs, "doc_id")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t, width) for t in texts_of(batch)]
        keys = np.array([set_key(s) for s in sets], np.int64)
        shown = [leading(s, percent) for s in sets]
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys[:, 0]),
                pa.array(keys[:, 1]),
                pa.array([hashes.view(np.int64) for hashes, _ in shown], pa.list_(pa.int64())),
                pa.array([least for _, least in shown], pa.int64()),
            ],
            ["doc_id", "n_shingles", "key_a", "key_b", "hashes", "least_shared"],
        )

    schema = f"doc_id {id_type}, n_shingles long, key_a long, key_b long, hashes array<long>, least_shared long"
    measured = docs.select("doc_id", "text").mapInArrow(per_batch(measure), schema)
    facts = settled(measured.withColumn("row", F.monotonically_increasing_id()))
    equal = facts.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*SET_KEY).agg(F.min("doc_id").alias("first_id"))
    active = with_possible_partners(without_equal_sets(facts, equal))
    classes = connected_components(near_duplicate_links(docs, active, width, percent, region_shingles))
    named = equal.join(classes, F.col("first_id") == F.col("id"), "left").select(*SET_KEY, F.coalesce("component", "first_id").alias("component_id"))
    return facts.join(named, SET_KEY, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def one_of_each_class(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest ``doc_id`` of each class stays."""
    classes = near_duplicate_classes(docs, width, percent)
    gone = classes.filter("component_id <> doc_id").select("doc_id").distinct()
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    return absent_from(whole, "doc_id", settled(gone)).select("doc.*")
