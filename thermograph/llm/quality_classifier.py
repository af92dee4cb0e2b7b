"""A quality classifier from learned subword vectors.

A word's vector is the mean of the vectors of the word and of its character
n-grams, all found by hash in one table; a text's vector is the mean over its
words, and a softmax turns it into a score.  Table and softmax are learned
together by stochastic gradient descent.  A word that repeats the one before it
counts as a word of its own kind, so that droning text can be told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import documents

BUCKETS = 1 << 17
DIMENSIONS = 12
NGRAMS = (2, 3, 4)
MOST_EXAMPLES = 1500
KEPT_WORDS = 1_000_000
REPEAT = b" "


class SubwordModel(NamedTuple):
    """What scoring needs: each bucket's part in the log odds of a good text, and their start."""

    weights: np.ndarray
    bias: float


def buckets_of(word: bytes) -> list[int]:
    """Buckets of a word and of its character n-grams, its ends marked."""
    marked = f"<{word.decode()}>"
    grams = {marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)}
    return [xxhash.xxh3_64_intdigest(g) % BUCKETS for g in [word, *sorted(grams)]]


def words_seen(text: str | None) -> list[bytes]:
    """The words of a text, each repeat of the word before it as ``REPEAT``."""
    words = (text or "").encode().split()
    return [REPEAT if word == before else word for word, before in zip(words, [None, *words])]


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and the share that each has in the text's vector."""
    words, counts = np.unique(np.array(words_seen(text), dtype=object), return_counts=True)
    found = [buckets_of(word) for word in words]
    shares = np.concatenate([np.full(len(b), n / len(b)) for b, n in zip(found, counts)] or [np.zeros(0)])
    buckets, place = np.unique(np.concatenate(found or [[]]).astype(np.int64), return_inverse=True)
    return buckets, np.bincount(place, shares, len(buckets)) / max(1, counts.sum())


def train(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 4.0, seed: int = 0) -> SubwordModel:
    """Learn from labelled texts (1 good, 0 bad); without texts every score is one half."""
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    softmax, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    examples = [(*_features(text), label) for text, label in zip(texts, labels)]
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        buckets, shares, label = examples[order[step % len(examples)]]
        vector = shares @ table[buckets]
        odds = vector @ softmax + bias
        chances = np.exp(odds - odds.max())
        miss = chances / chances.sum() - np.eye(2)[label]
        now = rate * (1 - step / steps)
        back = softmax @ miss
        softmax -= now * np.outer(vector, miss)
        bias -= 0.1 * now * miss
        table[buckets] -= now * np.outer(shares, back)
    return SubwordModel((table @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class _WordScores(dict):
    """Each word's part in the log odds, worked out when it is first seen."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = float(self.weights[buckets_of(word)].mean())
        return self[word]


@lru_cache(maxsize=1)
def _word_scores(weights: bytes) -> _WordScores:
    """One memory per model and Python process, so that it outlives a task."""
    return _WordScores(np.frombuffer(weights, dtype=np.float32))


def score_texts(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """doc_id and score, the probability that the text is good; other columns are ignored.

    Null and blank texts get the score of a text about which nothing is known.
    """
    weights, bias = model.weights.tobytes(), model.bias

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _word_scores(weights)
        for batch in batches:
            odds = []
            for text in batch["text"]:
                words = words_seen(text.as_py())
                odds.append(bias + sum(map(parts.__getitem__, words)) / max(1, len(words)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for testing: a fifth of them, by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> SubwordModel:
    """Fit to labelled documents that aren't held out.

    Takes at most ``most_examples`` of them, picked by a hash of their ids, each
    id once.  ``labels`` has doc_id and quality (1 good, 0 bad; others ignored).
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id")).limit(most_examples))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .orderBy("doc_id").limit(most_examples).collect())
    return train([r["text"] or "" for r in rows], [r["quality"] for r in rows])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all stored documents, learned from the stored labels that aren't held out."""
    docs = documents(spark, data_dir)
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
