"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Scores are inner products.  Anchors are joined by a shortest spanning tree.
The score of a candidate with one anchor bounds its score with the next one on
the tree: it can't differ by more than their distance times the candidate's
length.  Only candidates whose bounds reach the scores looked for are scored
again.

Anchors and candidates meet in blocks of bounded size, and each meeting
returns a few rows per anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import scratch_path

ANCHORS_PER_BLOCK = 256
ROWS_PER_BLOCK = 8192
# Blocks of candidates that meet one copy of the anchors.
BLOCKS_PER_GROUP = 128

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = POSITIVES + ", negative_id long, negative_score long"


class Vectors:
    """A block of rows as whole-number vectors; of rows with the same id the first counts."""

    def __init__(self, rows: pa.Array, scale: int):
        ids = rows.field("vec_id").to_numpy(zero_copy_only=False)
        keep = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        lists = rows.field("embedding").take(pa.array(keep))
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        self.ids = ids[keep]
        self.labels = rows.field("label").to_numpy(zero_copy_only=False)[keep]
        self.matrix = np.zeros((len(keep), max(lengths, default=0)))  # short vectors end in zeros
        self.matrix[np.arange(self.matrix.shape[1]) < lengths[:, None]] = np.floor(
            scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
        self.lengths = np.sqrt((self.matrix ** 2).sum(axis=1))
        self.longest = self.lengths.max(initial=0)

    def scores(self, some: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Exact inner products of ``some`` rows (their places) with a vector."""
        size = min(self.matrix.shape[1], len(vector))
        rows = self.matrix[:, :size] if 2 * len(some) > len(self.ids) else self.matrix[some, :size]
        bound = self.longest * np.sqrt((vector ** 2).sum())
        if bound >= 2.0 ** 63:
            raise OverflowError("scores of such long vectors don't fit into 64 bits")
        kind = float if bound < 2.0 ** 53 else np.longdouble
        found = (rows.astype(kind, copy=False) @ vector[:size].astype(kind)).astype(np.int64)
        return found if len(found) == len(some) else found[some]


def spanning_tree(matrix: np.ndarray) -> list[tuple[int, int, float]]:
    """Edges (row, earlier row, distance) of a shortest tree over all rows, from row 0 outwards."""
    squares = (matrix ** 2).sum(axis=1)

    def distances(k: int) -> np.ndarray:
        return np.sqrt(np.maximum(squares + squares[k] - 2 * (matrix @ matrix[k]), 0))

    nearest, parent, edges = distances(0), np.zeros(len(matrix), int), []
    nearest[0] = np.inf
    for _ in range(len(matrix) - 1):
        new = int(np.argmin(nearest))
        edges.append((new, int(parent[new]), float(nearest[new])))
        closer = distances(new)
        better = (closer < nearest) & np.isfinite(nearest)
        parent[better] = new
        nearest = np.where(better, closer, nearest)
        nearest[new] = np.inf
    return edges


def walk(anchors: Vectors, rows: Vectors, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor (its place) with the rows that ``wanted`` picks by their bounds, and their scores.

    ``wanted(anchor, low, high)`` gets the bounds of all rows' scores and returns places.
    """
    low = np.empty((len(anchors.ids), len(rows.ids)))
    high = np.empty_like(low)
    everything = np.arange(len(rows.ids))
    low[0] = high[0] = rows.scores(everything, anchors.matrix[0])
    for anchor, parent, distance in [(0, 0, 0.0), *spanning_tree(anchors.matrix)]:
        # The slack covers rounding in distances and lengths.
        reach = distance * rows.lengths * (1 + 1e-9) + (1 if anchor else 0)
        low[anchor] = low[parent] - reach
        high[anchor] = high[parent] + reach
        some = wanted(anchor, low[anchor], high[anchor])
        scores = rows.scores(some, anchors.matrix[anchor])
        low[anchor, some] = high[anchor, some] = scores
        yield anchor, some, scores


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > most:
        cut = np.partition(scores, len(scores) - most)[len(scores) - most]
        some = np.flatnonzero(scores >= cut)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:most]]


def _meetings(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[Vectors, Vectors, pa.Array]]:
    for batch in batches:
        for k in range(batch.num_rows):
            anchors, rows = (batch[name].slice(k, 1).flatten() for name in ("anchors", "candidates"))
            yield Vectors(anchors, scale), Vectors(rows, scale), anchors


def _find_positives(scale: int, most: int):
    def find(batches):
        for anchors, rows, _ in _meetings(batches, scale):
            def wanted(anchor, low, high):
                some = np.flatnonzero((rows.labels == anchors.labels[anchor]) & (rows.ids != anchors.ids[anchor]))
                if len(some) <= most:
                    return some
                return some[high[some] >= np.partition(low[some], len(some) - most)[len(some) - most]]

            found = []
            for anchor, some, scores in walk(anchors, rows, wanted):
                top = best(rows.ids[some], scores, most)
                found.append((np.full(len(top), anchors.ids[anchor]), rows.ids[some][top], scores[top]))
            yield _batch(found, ["anchor_id", "positive_id", "positive_score"])
    return find


def _find_negatives(scale: int, most: int, lowest: int, highest: int):
    def find(batches):
        for anchors, rows, stored in _meetings(batches, scale):
            positives = dict(zip(stored.field("vec_id").to_pylist(), stored.field("positives").to_pylist()))
            pairs = [[(p["positive_id"], p["positive_score"]) for p in positives[key]] for key in anchors.ids.tolist()]

            def wanted(anchor, low, high):
                least = min(lowest * score for _, score in pairs[anchor])
                greatest = max(highest * score for _, score in pairs[anchor])
                return np.flatnonzero((rows.labels != anchors.labels[anchor]) & (100 * high >= least)
                                      & (100 * low <= greatest))

            found = []
            for anchor, some, scores in walk(anchors, rows, wanted):
                ids = rows.ids[some]
                for positive, score in pairs[anchor]:
                    # Whole bounds keep the comparison exact: lowest % <= score <= highest %.
                    inside = np.flatnonzero((scores >= -(-lowest * score // 100)) & (scores <= highest * score // 100))
                    top = inside[best(ids[inside], scores[inside], most)]
                    found.append((np.full(len(top), anchors.ids[anchor]), np.full(len(top), positive),
                                  np.full(len(top), score), ids[top], scores[top]))
            yield _batch(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _batch(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)],
                                      names=names)


def _in_blocks(rows: DataFrame, n_rows: int, per_block: int, name: str) -> DataFrame:
    """Rows as arrays of about ``per_block``, sorted by id; rows with the same id fall into the same block."""
    blocks = 1 + n_rows // per_block
    return (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct(*rows.columns))).alias(name)))


def _first(rows: DataFrame, keys: list[str], score: str, key: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    ``vectors`` has vec_id, label and embedding; rows for which ``anchor`` holds
    are anchors.  Each component counts as the whole number at or below
    ``scale`` times its value.  The positives of an anchor are the ``positives``
    other rows of its label that score highest with it.  Its negatives for a
    positive are the ``negatives`` highest rows of other labels that score
    ``lowest`` to ``highest`` percent of the positive's score.  Ties go to the
    smaller vec_id; fewer rows are returned where there are fewer.

    Rows without vec_id, label or embedding, and those with a null, NaN or
    infinite component take no part.  Of rows that share a vec_id, the one with
    the smallest label (then vector) counts.  Shorter vectors count as if they
    ended in zeros.  Other columns are left out.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN isn't less
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable)
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if(anchor)).first()
    blocks = 1 + n_rows // ROWS_PER_BLOCK
    groups = max(1 + blocks // BLOCKS_PER_GROUP, min(blocks, spark.sparkContext.defaultParallelism))
    path = scratch_path(spark, "vector-blocks")
    columns = ["vec_id", "label", "embedding"]
    _in_blocks(rows.select(*columns), n_rows, ROWS_PER_BLOCK, "candidates").write.parquet(path)
    candidates = spark.read.parquet(path).select(F.pmod("block", F.lit(groups)).alias("group"), "candidates")

    def meet(some: DataFrame, find, schema: str) -> DataFrame:
        """Every block of anchors beside every block of candidates."""
        copies = _in_blocks(some, n_anchors, ANCHORS_PER_BLOCK, "anchors").select(
            "anchors", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        return candidates.join(copies, "group").select("anchors", "candidates").mapInArrow(find, schema)

    anchors = rows.where(anchor).select(*columns)
    close = _first(meet(anchors, _find_positives(scale, positives), POSITIVES), ["anchor_id"], "positive_score",
                   "positive_id", positives)
    close = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    hard = meet(anchors.join(close, "vec_id"), _find_negatives(scale, negatives, lowest, highest), NEGATIVES)
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
