"""Near-duplicate documents by ProbMinHash signatures.

Each shingle of five words arrives at random times, at a rate that is its weight, and
claims a random place of the signature each time; a place keeps the shingle that came
first.  Arrivals after all places are taken by earlier ones cannot matter, so a
document's process stops there.  Two signatures agree in a place with the probability
Jaccard similarity of the weighted shingles.  All shingles of a document weigh the same,
however often it repeats them, as pairs are judged by their sets of shingles.

Signatures are cut into bands.  In a band's bucket all members are compared with one
leader; those too far from it are compared with more leaders of their own in the next
rounds.  Jaccard
distance is a metric, so a member close to its leader and one far from it can only be
similar if their distances to it differ by less than the threshold.  These pairs are
compared last, and only where no other links have joined the two already.  No bucket is
ever expanded into all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.components import connected_components
from sagebrush.llm.windows import mixed, rolling_hashes, whole_windows, word_hashes
from sagebrush.session import materialize

SHINGLE = 5
BANDS, ROWS = 32, 8
PLACES = BANDS * ROWS
#: Arrivals of a batch of texts that are drawn at once.
ARRIVALS = 1 << 20


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of all texts: the text each is from, its hash and its weight,
    which is one whatever its count.  Also a digest of each text's words.
    A text of fewer than five words has one shingle, all its words."""
    hashes, stops = word_hashes(texts)
    starts = np.append(0, stops)[:-1]
    digests = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(starts, stops)]
    lengths = stops - starts
    text = np.repeat(np.arange(len(texts)), lengths)
    whole = whole_windows(stops, SHINGLE)
    owners, shingles = text[:len(whole)][whole], rolling_hashes(hashes, SHINGLE)[whole]
    short = np.flatnonzero(lengths < SHINGLE)
    owners = np.append(owners, short)
    shingles = np.append(shingles, np.array([int.from_bytes(digests[i][:8], "little") for i in short], np.uint64))
    order = np.argsort(owners, kind="stable")
    owners, shingles = owners[order], shingles[order]
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        shingles[a:b].sort()
    new = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (shingles[1:] != shingles[:-1])))
    return owners[new], shingles[new], np.ones(len(new)), digests


def signatures(owners: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """One row of :data:`PLACES` shingles for each text."""
    first = np.full(texts * PLACES, np.inf)
    claimed = np.zeros(texts * PLACES, np.uint64)
    latest = np.full(texts, np.inf)
    times, arrival, burst = np.zeros(len(owners)), 1, 1
    while len(owners):
        # The next few arrivals of every shingle that can still be early enough.
        steps = np.arange(arrival, arrival + burst, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        drawn = mixed(shingles[:, None] + steps)
        waits = -np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weights[:, None]
        waits[:, 0] += times
        arrivals = np.cumsum(waits, axis=1)
        who, which = np.nonzero(arrivals < latest[owners][:, None])
        came = arrivals[who, which]
        places = owners[who] * PLACES + (mixed(drawn[who, which]) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(first, places, came)
        earliest = came == first[places]
        claimed[places[earliest]] = shingles[who[earliest]]
        latest = first.reshape(texts, PLACES).max(axis=1)
        going = arrivals[:, -1] < latest[owners]
        owners, shingles, weights, times = owners[going], shingles[going], weights[going], arrivals[going, -1]
        arrival += burst
        burst = min(2 * burst, 1 + ARRIVALS // max(1, len(owners)))
    return claimed.reshape(texts, PLACES)


def band_signatures(documents: DataFrame, key: str) -> DataFrame:
    """``id``, ``digest`` of the words and the ``bands`` of every whole text."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, shingles, weights, digests = weighted_shingles(batch.column(1).to_pylist())
        rows = signatures(owners, shingles, weights, batch.num_rows).reshape(-1, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
        for place in range(ROWS):
            bands = mixed(bands * np.uint64(0xD6E8FEB86659FD93) + rows[:, :, place])
        offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))], ["id", "digest", "bands"])

    return map_batches(documents.select(F.col(key).cast("long"), "text"), sign,
                       "id bigint, digest binary, bands array<bigint>", rows=500)


def possible_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, and a few others.

    Long rows so need no shuffle to drop most of them.  The ids set bits by their hash, eight
    bits for each id but 8 MB at most; with more ids than that more other rows stay."""
    chunks = min(2048, 1 + ids.count() * 8 // 32768)
    bit = F.pmod(F.xxhash64("id"), F.lit(chunks * 32768))
    chunk, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = ids.groupBy(chunk.alias("_chunk")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.join(F.broadcast(bits), chunk == F.col("_chunk")).where(is_set).drop("_chunk", "_bits")


def shingle_sets(documents: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``id`` and the distinct ``shingles`` of the documents in ``ids``."""
    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, shingles, _, _ = weighted_shingles(batch.column(1).to_pylist())
        offsets = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.view(np.int64)))],
            ["id", "shingles"])

    texts = documents.select(F.col(key).cast("long").alias("id"), "text")
    wanted = possible_rows(texts, ids).join(ids, "id", "left_semi")
    return map_batches(wanted, collect, "id bigint, shingles array<bigint>").dropDuplicates(["id"])


def led_pairs(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Each member ``b`` with a leader ``a`` of its buckets: one row for all ``bands`` they share."""
    return (members.join(leaders, "band").where("id != a").groupBy("a", F.col("id").alias("b"))
            .agg(F.collect_list("band").alias("bands")))


def similar_pairs(members: DataFrame, documents: DataFrame, key: str, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of similar documents that link all that share a bucket;
    ``members`` has ``band`` and ``id``."""
    far = 1 - threshold
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    open_members = materialize(members.join(crowded, "band", "left_semi").distinct(), "bucket-members")
    ids = materialize(open_members.select("id").distinct(), "open-ids")
    sets = materialize(shingle_sets(documents, key, ids), "shingles")

    def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (pairs.join(left, "a").join(right, "b")
                .select(*pairs.columns, (1 - common / (F.size("of_a") + F.size("of_b") - common)).alias("distance")))

    near = F.col("distance") <= far + 1e-12
    compared, leading, open_sets = None, 1, sets
    while not open_members.isEmpty():
        if leading == 1:  # a bucket may hold a third of all documents until its copies are out
            leaders = open_members.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n"))
            leaders = leaders.where("n > 1").drop("n")
        else:
            place = F.row_number().over(Window.partitionBy("band").orderBy("id"))
            leaders = open_members.withColumn("place", place).where(F.col("place") <= leading)
            leaders = leaders.select("band", F.col("id").alias("a"))
        leaders = materialize(leaders, "leaders")
        placed = materialize(distances(led_pairs(open_members, leaders), open_sets), "distances")
        compared = placed if compared is None else compared.union(placed)
        bands = [F.flatten(F.collect_list(F.when(where, F.col("bands")))) for where in (~near, near)]
        left = (placed.groupBy(F.col("b").alias("id")).agg(F.array_except(*bands).alias("bands"))
                .select(F.explode("bands").alias("band"), "id")
                .join(leaders.withColumnRenamed("a", "id"), ["band", "id"], "left_anti"))
        open_members = materialize(left, "bucket-members")
        if leading == 1:  # far fewer are left, so later rounds move less
            open_sets = materialize(sets.join(open_members.select("id").distinct(), "id", "left_semi"), "shingles")
        leading *= 8
    if compared is None:
        return members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)

    links = compared.where(near).select("a", "b").distinct()
    classes = connected_components(links)
    apart = compared.where(~near & (F.col("distance") <= 2 * far + 1e-12))
    for end in ("a", "b"):
        apart = (apart.join(classes.select(F.col("id").alias(end), F.col("component").alias(f"class_{end}")), end, "left")
                 .withColumn(f"class_{end}", F.coalesce(f"class_{end}", end)))
    border = (apart.where("class_a != class_b")
              .select("a", F.col("bands").alias("met"), F.col("b").alias("other"), F.col("distance").alias("away"))
              .join(compared.where(near), "a")
              .where(F.arrays_overlap("met", "bands") & (F.col("away") - F.col("distance") <= far + 1e-12))
              .select(F.least("other", "b").alias("a"), F.greatest("other", "b").alias("b")).distinct())
    return links.union(materialize(distances(border, sets).where(near).select("a", "b"), "similar"))


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """``key`` and ``class_id``, the smallest key among all documents that a chain of
    similar ones connects.

    Similarity is the Jaccard coefficient of the sets of five-word shingles, checked
    exactly.  Documents with the same words are copies and always in one class, so all
    null and empty texts are.  ``key`` is an integer and not null; repeated rows stay.
    """
    signed = materialize(band_signatures(documents, key), "signatures")
    texts = materialize(signed.groupBy("digest").agg(F.min("id").alias("id")), "distinct-texts")
    members = signed.join(texts, ["digest", "id"], "left_semi").select("id", F.explode("bands").alias("band"))
    classes = connected_components(similar_pairs(members, documents, key, threshold))
    return (signed.select(F.col("id").alias(key), "digest").join(texts, "digest")
            .join(classes, "id", "left").select(key, F.coalesce("component", "id").alias("class_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates; one document of each class is kept."""
    return near_duplicate_classes(read_table(spark, root, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("class_id"))
