"""Near duplicates by circulant MinHash, every link confirmed on whole shingle sets.

A text's set holds its distinct runs of neighbouring words, pairs by default.  One permutation
gives each shingle a place on a circle; a second one labels the places.  All
coordinates of the signature come from shifting the second permutation along
the circle: coordinate k is the least label found k steps on from any shingle.
Equal runs of ``ROWS`` coordinates put texts in the same bucket.  Two texts with
a similarity of 0.8 miss each other in all ``BANDS`` runs once in 150,000
times; those that meet are compared exactly.

Large groups of copies never become all their pairs.  Texts with equal sets are
one class.  Each bucket first compares its members with its smallest one, which
joins nearly every group; only members still apart from it are then compared
with the others that met the same smallest one.  Time for this last step grows
with the square of a family whose texts are alike but mostly not similar enough.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import documents
from thermograph.operators.components import connected_components
from thermograph.session import cut_lineage

BANDS, ROWS = 30, 5
CIRCLE_BITS = 20
SIMILAR_PERCENT = 80
NO_ID = 1 << 62


@functools.cache
def _circle() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels seen from every place of the circle, and odd factors and offsets that hash a band."""
    random = np.random.Generator(np.random.PCG64(20))
    labels = random.permutation(1 << CIRCLE_BITS).astype(np.int32)
    seen = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([labels, labels[:BANDS * ROWS]]), BANDS * ROWS)
    factors = random.integers(1 << 62, size=ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return seen, factors, random.integers(1 << 62, size=BANDS, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, n_words: int = 2) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``n_words``, ASCII letters in lower case.

    A text of fewer words is one shingle; a null or blank text has none.
    """
    words = np.array(list(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split())),
                     dtype=np.uint64)
    n_words = min(n_words, len(words))
    hashes = _mixed(words[max(n_words - 1, 0):])
    for k in reversed(range(n_words - 1)):
        hashes = _mixed(words[k:k + len(hashes)] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes)
    return np.unique(hashes)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature of a set that isn't empty."""
    seen, factors, offsets = _circle()
    places = (shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = np.min([seen[places[k:k + 2048]].min(axis=0) for k in range(0, len(places), 2048)], axis=0)
    bands = least.astype(np.uint64).reshape(BANDS, ROWS)
    return _mixed(_mixed(bands * factors).sum(axis=1, dtype=np.uint64) + offsets).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), n_words) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], names=["doc_id", "n_shingles", "digest", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), n_words).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _similar(a: str, b: str) -> Column:
    """Whether two columns of shingle sets share enough of their union."""
    sizes = F.size(a) + F.size(b)
    return (100 + SIMILAR_PERCENT) * F.size(F.array_intersect(a, b)) >= SIMILAR_PERCENT * sizes


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose doc_id is in the only column of ``ids``, repeats allowed.

    Up to 64 neighbouring ids travel as the bits of one number.  Where ids lie
    densely, this list is so small that Spark can mostly broadcast it, and the
    texts stay where they are.
    """
    bit = "cast({} & 63 AS int)"
    blocks = cut_lineage(ids.toDF("id").groupBy(F.shiftright("id", 6).alias("block"))
                         .agg(F.bit_or(F.expr(f"shiftleft(1L, {bit.format('id')})")).alias("bits")))
    return (texts.join(blocks, F.shiftright("doc_id", 6) == F.col("block"))
            .where(f"shiftright(bits, {bit.format('doc_id')}) & 1 = 1").select(*texts.columns))


def _links(texts: DataFrame, classes: DataFrame, n_words: int) -> DataFrame:
    """Links (a, b) that connect every group of similar classes; ``classes`` has id and keys."""
    placed = classes.select("id", F.explode("keys").alias("key"))
    shared = (placed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    mates = cut_lineage(placed.join(shared, "key").where("id != first").select("first", "id").distinct())
    wanted = mates.select("id").union(mates.select("first"))
    sets = cut_lineage(_with_ids(texts, wanted).mapInArrow(
        lambda batches: _sets(batches, n_words), "id long, shingles array<long>").dropDuplicates(["id"]))
    firsts = sets.select(F.col("id").alias("first"), F.col("shingles").alias("first_set"))
    links = cut_lineage(mates.join(sets, "id").join(firsts, "first")
                        .where(_similar("shingles", "first_set")).select("id", "first"))

    groups = connected_components(links)
    of_first = groups.select(F.col("node").alias("first"), F.col("component").alias("first_group"))
    grouped = (mates.join(groups, F.col("id") == F.col("node"), "left").join(of_first, "first", "left")
               .select("first", "id", F.coalesce("component", "id").alias("group"),
                       F.coalesce("first_group", "first").alias("first_group"))
               .withColumn("apart", F.col("group") != F.col("first_group")))
    apart = cut_lineage(grouped.where("apart"))
    near = grouped.join(apart.select("first").distinct(), "first", "left_semi").join(sets, "id")
    # The sets are compared inside the join, so pairs that aren't similar never become rows.
    a, b = (apart.join(sets, "id").alias("a"), near.alias("b"))
    missed = a.join(b, (F.col("a.first") == F.col("b.first")) & (F.col("a.group") != F.col("b.group"))
                    & (~F.col("b.apart") | (F.col("a.id") < F.col("b.id")))
                    & _similar("a.shingles", "b.shingles")).select("a.id", "b.id")
    return links.union(missed)


def near_duplicates(docs: DataFrame, n_words: int = 2) -> DataFrame:
    """Every document's group of near copies: doc_id, n_shingles, component_id, kept.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Documents are
    linked when their sets of shingles of ``n_words`` share at least 80 % of their union; a group is
    everything that links reach, named after its smallest doc_id, and only that
    document is kept.  Null and blank texts are linked with nothing.  Rows that
    repeat a doc_id belong to one group.  A row without a doc_id joins the
    group of documents with the same set; if none has an id it stays, without one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(texts.mapInArrow(
        lambda batches: _signatures(batches, n_words), "doc_id long, n_shingles long, digest binary, keys array<long>"))
    same = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"))
    classed = signed.join(same, "digest", "left")
    groups = connected_components(_links(texts, classed.where("doc_id = id").select("id", "keys"), n_words))
    component = F.coalesce("component", "id", "doc_id")
    return (classed.join(groups, F.col("id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """row (all columns of ``docs``), text and own_id.

    own_id is the doc_id, or a hash from ``NO_ID`` on where it is null or names
    another text too.  Of several texts with one doc_id, one keeps it.
    """
    text_hash = F.xxhash64("text")
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(NO_ID - 1)).bitwiseOR(F.lit(NO_ID))
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text", doc_id.alias("doc_id"),
                       text_hash.alias("text_hash"), hashed.alias("hashed"))
    clashes = cut_lineage(rows.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("clash_id"))
                          .agg(F.min("text_hash").alias("first_hash"), F.max("text_hash").alias("last_hash"))
                          .where("first_hash < last_hash").drop("last_hash"))
    if clashes.isEmpty():
        return rows.select("row", "text", F.coalesce("doc_id", "hashed").alias("own_id"))
    first = F.col("first_hash").isNull() | (F.col("first_hash") == F.col("text_hash"))
    return (rows.join(clashes, F.col("doc_id") == F.col("clash_id"), "left")
            .select("row", "text", F.coalesce(F.when(first, F.col("doc_id")), "hashed").alias("own_id")))


def keep_one(docs: DataFrame, n_words: int = 2) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near copies.

    Groups are those of :func:`near_duplicates`, but every row is judged by its
    own text, also where doc_ids are missing or name several texts.  Rows with a
    doc_id are kept before those without.  Equal rows are cut down to one of
    them, except blank ones without a doc_id.
    """
    owned = _with_own_ids(docs)
    groups = cut_lineage(near_duplicates(owned.select(F.col("own_id").alias("doc_id"), "text"), n_words)
                         .select(F.col("doc_id").alias("own_id"), "n_shingles", "kept"))
    kept = groups.where(f"kept AND (n_shingles > 0 OR own_id < {NO_ID})").groupBy("own_id").agg(F.count("*").alias("n"))
    repeated = cut_lineage(kept.where("n > 1").select("own_id"))
    gone = groups.where("NOT kept").select("own_id").union(repeated).distinct()
    once = owned.join(gone, "own_id", "left_anti").select("row.*")
    if repeated.isEmpty():
        return once
    return once.unionByName(owned.join(repeated, "own_id", "left_semi").dropDuplicates(["own_id"]).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all stored documents."""
    return near_duplicates(documents(spark, data_dir))
