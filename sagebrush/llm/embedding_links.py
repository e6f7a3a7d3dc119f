"""Near-duplicate embeddings by comparison within overlapping shards.

Vectors of one label are dealt to their nearest centres, so that shards overlap.  No two
centres are close to each other, so a tight group of vectors is not torn apart.  An audit
compares a sample with all vectors of its label and finds to how many centres each must
go for linked vectors to meet.

In a shard all vectors are compared, in double precision.  A shard of too many vectors is
cut into blocks, and each pair of blocks is compared on its own.  A shard returns counts of
links and the smallest linked id, never the pairs.  Equal vectors are compared once and
counted as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.components import connected_components
from sagebrush.session import materialize

#: Vectors in a shard on average and in a block at most on average.
SHARD, BLOCK = 500, 1500
#: Centres of one label at most; beyond it shards grow and are cut into blocks.
CENTRES = 256
#: Centres differ in cosine from each other by this much more than linked vectors.
MARGIN = 0.1
#: Nearest centres that a vector goes to at least, and the share of links that must meet.
REACH, MET = 2, 0.95
#: Every so many ids one is audited, and so many vectors of a label at least; this many at once.
AUDIT_EVERY, AUDIT_LEAST, AUDIT_AT_ONCE = 50, 1000, 20_000


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``label``, ``unit`` (the vector at length one), ``id`` and ``copies`` of each
    different direction that can link at all."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return (usable.select("vec_id", "label", values.alias("values"), length.alias("length"))
            .where("length > 0").select("vec_id", "label", F.transform("values", lambda x: x / F.col("length")).alias("unit")))


def _chosen(many: dict[int, int], wanted: dict[int, float], salt: int):
    """Whether a hash picks a vector, so that about ``wanted`` of each label are."""
    spread, bound = 1 << 30, F.lit(0)
    for label, count in many.items():
        bound = F.when(F.col("label") == label, int(min(1, wanted[label] / count) * spread)).otherwise(bound)
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(spread)) < bound


def pick_centres(vectors: DataFrame, many: dict[int, int], threshold: float) -> dict[int, np.ndarray]:
    """Centres of each label: vectors picked by a hash, without those close to another."""
    wanted = {label: min(CENTRES, 1 + count // SHARD) for label, count in many.items()}
    picked = vectors.where(_chosen(many, wanted, 1)).select("id", "label", "unit").collect()
    centres = {}
    for label in many:
        kept = []
        for row in sorted((row for row in picked if row["label"] == label), key=lambda row: row["id"]):
            if not kept or (np.array(kept) @ row["unit"]).max() < threshold - MARGIN:
                kept.append(row["unit"])
        centres[label] = np.array(kept)
    return centres


def _ranks(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each row the place of every centre among its nearest ones."""
    return np.argsort(np.argsort(-(units @ centres.T), axis=1, kind="stable"), axis=1).astype(np.int16)


def audit_reach(vectors: DataFrame, many: dict[int, int], centres: dict[int, np.ndarray],
                threshold: float) -> dict[int, int]:
    """To how many centres vectors of each label must go, so that :data:`MET` of all
    links meet in a shard, and as many of a vector's own links on average."""
    several = [label for label in many if len(centres[label]) > 1]
    reach = {label: min(REACH, max(1, len(centres[label]))) for label in many}
    if not several:
        return reach
    audited = vectors.where(F.col("label").isin(several)).where(
        (F.col("id") % AUDIT_EVERY == 0) | _chosen(many, dict.fromkeys(many, AUDIT_LEAST), 2))
    parts = 1 + audited.count() // AUDIT_AT_ONCE
    found = {label: np.zeros((2, len(centres[label]))) for label in several}
    for part in range(parts):
        rows = audited.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(parts)) == part).select("id", "label", "unit").toArrow()
        labels, ids, units = rows["label"].to_numpy(), rows["id"].to_numpy(), _matrix(rows["unit"])
        sample = {label: (ids[labels == label], units[labels == label]) for label in several if (labels == label).any()}

        def meet(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = [np.zeros((3, 0), np.int64)]
            batch_labels, batch_ids = batch.column(1).to_numpy(), batch.column(0).to_numpy()
            for label in np.intersect1d(batch_labels, list(sample)).tolist():
                own = np.flatnonzero(batch_labels == label)
                theirs = _matrix(batch.column(2).take(pa.array(own)))
                asked, known = sample[label]
                one, other = np.nonzero((known @ theirs.T >= threshold) & (asked[:, None] != batch_ids[own]))
                ranks, their_ranks = _ranks(known, centres[label]), _ranks(theirs, centres[label])
                for at in range(0, len(one), 100_000):
                    some = one[at:at + 100_000]
                    needed = np.maximum(ranks[some], their_ranks[other[at:at + 100_000]]).min(axis=1)
                    pairs, counts = np.unique(some * len(centres[label]) + needed, return_counts=True)
                    some, needed = np.divmod(pairs, len(centres[label]))
                    columns.append(np.array([asked[some], needed, counts]))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1)], ["id", "needed", "links"])

        links = (map_batches(vectors.select("id", "label", "unit"), meet, "id bigint, needed bigint, links bigint")
                 .groupBy("id", "needed").agg(F.sum("links").alias("links")))
        shares = links.withColumn("share", F.col("links") / F.sum("links").over(Window.partitionBy("id")))
        named = shares.join(audited.select("id", "label"), "id")
        for row in named.groupBy("label", "needed").agg(F.sum("links").alias("links"), F.sum("share").alias("share")).collect():
            found[row["label"]][:, row["needed"]] += row["links"], row["share"]
    for label, counts in found.items():
        if counts.any():
            met = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
            reach[label] = max(reach[label], 1 + int(np.argmax((met >= MET).all(axis=0))))
    return reach


def deal_to_shards(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vectors`` with a ``shard`` key, each under its nearest ``centres``, blocks of
    large shards paired; ``own`` is a vector's block."""
    many = {row["label"]: row["count"] for row in vectors.groupBy("label").count().collect()}
    centres = pick_centres(vectors, many, threshold)
    reach = audit_reach(vectors, many, centres, threshold)

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = batch.column(1).to_numpy()
        nearest = [[0]] * batch.num_rows
        for label in np.unique(labels).tolist():
            if len(centres[label]) > 1:
                rows = np.flatnonzero(labels == label)
                close = _matrix(batch.column(2).take(pa.array(rows))) @ centres[label].T
                for row, order in zip(rows, np.argsort(-close, axis=1, kind="stable")[:, :reach[label]].tolist()):
                    nearest[row] = order
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.list_(pa.int32()))],
                                          ["id", "label", "unit", "copies", "centres"])

    dealt = map_batches(vectors.select("id", "label", "unit", "copies"), deal,
                        "id bigint, label int, unit array<double>, copies bigint, centres array<int>")
    dealt = materialize(dealt.withColumn("centre", F.explode("centres")), "dealt-vectors")
    blocks = dealt.groupBy("label", "centre").agg((F.lit(1) + F.floor(F.count("*") / BLOCK)).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (dealt.join(blocks, ["label", "centre"]).withColumn("own", own).withColumn("other", other)
            .select("id", "unit", "copies", "centres", "own",
                    F.struct("label", "centre", F.least("own", "other").alias("low"),
                             F.greatest("own", "other").alias("high")).alias("shard")))


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that a chain of links leads to."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        front = np.array([start] if first[start] < 0 else [], int)
        while len(front):
            first[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
    return first


def count_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``others`` and ``first`` of linked vectors (``id``, ``label``, ``unit``,
    ``copies``), once for each shard: how many vectors link that meet in no earlier
    shard, and the smallest id that the shard's links lead to."""
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, own, units = table["id"].to_numpy(), table["own"].to_numpy(), _matrix(table["unit"])
        shard = table["shard"][0].as_py()
        linked = units @ units.T >= threshold
        linked |= linked.T
        np.fill_diagonal(linked, False)
        nearest = _matrix(table["centres"]).astype(int)
        under = np.zeros((len(ids), 1 + nearest.max()), np.float32)
        under[np.arange(len(ids))[:, None], nearest] = 1
        earlier = under[:, :shard["centre"]]
        counted = linked & (earlier @ earlier.T == 0)
        if shard["low"] != shard["high"]:
            counted &= own[:, None] != own
        some = linked.any(axis=1)
        others = counted @ table["copies"].to_numpy().astype(float)
        return pa.table({"id": ids[some], "others": others[some].astype(np.int64), "first": ids[first_linked(linked)][some]})

    return (deal_to_shards(vectors, threshold).groupBy("shard")
            .applyInArrow(find, "id bigint, others bigint, first bigint"))


def link_embeddings(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link if their labels are equal and their cosine is ``threshold`` or more;
    ``component_id`` is the smallest id that links lead to.  A vector that is null,
    zero or holds a null or non-finite number, or has no label, links with nothing.
    """
    units = materialize(usable_vectors(embeddings), "unit-vectors")
    same = materialize(units.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                       "different-vectors")
    links = materialize(count_links(same, threshold), "links")
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    chains = links.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = (same.join(others, "id", "left").join(connected_components(chains), "id", "left")
             .select("label", "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    placed = units.join(materialize(found, "vector-links"), ["label", "unit"]).select("vec_id", "n_links", "component_id")
    return (embeddings.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.93 or more."""
    return link_embeddings(read_table(spark, root, "embeddings"))
