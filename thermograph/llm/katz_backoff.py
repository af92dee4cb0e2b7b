"""A Katz backoff language model of word pairs, fitted and applied over a whole corpus.

The chance of a word after another rests on how often the pair was seen in
training.  Counts up to ``MOST_DISCOUNTED`` are discounted by Good-Turing
estimates.  What the discounts free after a word is shared among the words
never seen behind it, in proportion to their chance on their own, so that the
chances after each word add up to exactly one.  A word on its own is treated
alike: what is freed there goes to one word that stands for all unknown ones.

No task holds the whole model.  Texts are cut into blocks, and each block asks
for the counts of its distinct words and pairs only.  Questions are grouped by
ranges of hashes: each range is one part of the count table, adds up what the
blocks have seen, and answers every block in the order it asked.  A word or
pair is in a block's question once, however often it occurs, so frequent ones
don't pile up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import documents
from thermograph.session import scratch_path

# Counts above this are taken as they are.
MOST_DISCOUNTED = 5
TOKENS_PER_BLOCK = 1_000_000
TOKENS_PER_RANGE = 3_000_000
# Stands for the end of a text, and as the word before its first one; never a word itself.
EDGE = b"\n"

_BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, n_tokens long, tokens binary, words binary")
_QUESTIONS = "part int, block long, keys binary, amounts binary"
_ANSWERS = "part int, block long, amounts binary, first binary, counts array<long>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Discounts(NamedTuple):
    """How counts of words, or of pairs, are discounted, and what was counted."""

    kept: np.ndarray  # what is left of a count of 0, 1 and so on; higher counts stay whole
    kinds: int
    total: int
    freed: float  # taken off all counts together

    def of(self, seen: np.ndarray) -> np.ndarray:
        return np.where(seen < len(self.kept), self.kept[np.minimum(seen, len(self.kept) - 1)], seen)


def good_turing(kinds_by_count: list[int]) -> np.ndarray:
    """Discounted counts 0 to k, from how many kinds were seen once, twice, up to k + 1 times.

    Takes the greatest k up to ``MOST_DISCOUNTED`` for which each discounted
    count is above 0 and below the count itself.  Where there is none, as in a
    tiny corpus, a count of one becomes a half.
    """
    n = [0, *kinds_by_count]
    for k in range(min(MOST_DISCOUNTED, len(n) - 2), 0, -1):
        if min(n[1:k + 2]) == 0:
            continue
        tail = (k + 1) * n[k + 1] / n[1]
        if tail >= 1:
            continue
        kept = [((r + 1) * n[r + 1] / n[r] - r * tail) / (1 - tail) for r in range(1, k + 1)]
        if all(0 < value < r for r, value in enumerate(kept, 1)):
            return np.array([0.0, *kept])
    return np.array([0.0, 0.5])


# ---- messages between blocks and count tables -------------------------------

def pack(values: np.ndarray) -> bytes:
    """Numbers of one width as compressed byte planes: equal high bytes cost next to nothing."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Rising unsigned numbers as packed steps."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def questions(block: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[tuple]:
    """Sorted keys and what the block adds to each, cut into the ``parts`` ranges of the count table."""
    edges = [(part << 64) // parts for part in range(1, parts)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, dtype=np.uint64)).tolist(), len(keys)]
    for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if start < end:
            yield part, block, pack_sorted(keys[start:end]), pack(amounts[start:end])


def _whole_counts(sums: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The sums themselves; also kinds and tokens seen, and how many kinds were seen once, twice and so on."""
    often = np.bincount(np.minimum(sums, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)
    return sums, [int((sums > 0).sum()), int(sums.sum()), *often[1:MOST_DISCOUNTED + 2].tolist()]


def _backoff_shares(sums: np.ndarray) -> tuple[np.ndarray, None]:
    """Per word, what the words unseen behind it share over their chance alone; see ``_ask_contexts``.

    Where the discounts free nothing, the word counts as followed once more by
    something unseen; the share of such a word is negative.
    """
    freed, alone = sums.real, sums.imag
    return np.where(freed > 0, freed, -1) / (1 - alone), None


def count_table(asked: DataFrame, path: str, kind, finish) -> DataFrame:
    """Answers all questions: sums over the blocks, passed through ``finish``.

    The answers are written at ``path``, a group of rows per range of keys, and
    read back.  Each block finds its own in the order in which it asked, and a
    mark on those keys that no earlier block has asked for.
    """

    def add_up(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[name].to_pylist() for name in ("block", "keys", "amounts"))), key=lambda r: r[0])
        asked_keys = [unpack_sorted(row[1]) for row in rows]
        distinct, first, place = np.unique(np.concatenate(asked_keys), return_index=True, return_inverse=True)
        sums = np.zeros(len(distinct), kind)
        np.add.at(sums, place, np.concatenate([unpack(row[2], kind) for row in rows]))
        results, counts = finish(sums)
        leads = np.zeros(len(place), np.uint8)
        leads[first] = 1
        cuts = np.cumsum([len(keys) for keys in asked_keys])[:-1]
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()),
            "block": pa.array([row[0] for row in rows], pa.int64()),
            "amounts": pa.array([pack(x) for x in np.split(results[place], cuts)], pa.binary()),
            "first": pa.array([pack(x) for x in np.split(leads, cuts)], pa.binary()),
            "counts": pa.array([counts] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})

    asked.groupBy("part").applyInArrow(add_up, _ANSWERS).write.parquet(path)
    return asked.sparkSession.read.schema(_ANSWERS).parquet(path)


def _discounts(answers: DataFrame) -> Discounts:
    sums = dict(answers.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col")).collect())
    kinds, total, *often = [sums.get(k, 0) for k in range(MOST_DISCOUNTED + 3)]
    kept = good_turing(often)
    return Discounts(kept, kinds, total, sum((r - kept[r]) * often[r - 1] for r in range(1, len(kept))))


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    """Answers of each block, in the order of the ranges."""
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "amounts", "first"))).alias(name))


def _joined(parts: list[dict], field: str, kind) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unpack(part[field], kind) for part in parts or [])])


# ---- texts as blocks ---------------------------------------------------------

class _Vocabulary(dict):
    """Numbers words in the order they first occur; number 0 is the edge of a text."""

    def __init__(self):
        super().__init__({EDGE: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their words, the end of each text as 0, some million tokens at a time."""
    made = 0

    def block():
        nonlocal made
        made += 1
        tokens = np.concatenate(texts)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in vocabulary), np.uint64, len(vocabulary))
        row = ((TaskContext.get().partitionId() << 32) + made, ids, held, len(tokens), pack(tokens), pack(hashes))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("n_tokens", pa.int64()), ("tokens", pa.binary()), ("words", pa.binary())])
    vocabulary, texts, ids, held, size = _Vocabulary(), [], [], [], 0
    for batch in batches:
        for doc_id, text, out in zip(batch["doc_id"].to_pylist(), batch["text"], batch["held_out"].to_pylist()):
            # Bytes are lower-cased and split as ASCII, whatever else the text holds.
            words = (text.as_py() or "").encode().lower().split()
            numbers = np.zeros(len(words) + 1, np.int32)
            numbers[:-1] = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
            texts.append(numbers)
            ids.append(doc_id)
            held.append(out)
            size += len(numbers)
            if size >= TOKENS_PER_BLOCK:
                yield block()
                vocabulary, texts, ids, held, size = _Vocabulary(), [], [], [], 0
    if texts:
        yield block()


class _Block:
    """A stored block, its distinct words and pairs in the order in which the count tables answer."""

    def __init__(self, row: dict):
        self.row = row
        self.tokens = unpack(row["tokens"], np.int32)
        hashes = unpack(row["words"], np.uint64)
        order = np.argsort(hashes)
        self.words = hashes[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ends = np.flatnonzero(self.tokens == 0) + 1
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.word = place[self.tokens]
        self.before = np.concatenate([place[:1], self.word[:-1]])  # the end of a text precedes the next one
        self.learned = np.repeat(~np.array(row["held_out"], bool), self.ends - self.starts)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct pairs, where each first occurs, and each token's pair."""
        first, second = self.words[self.before], self.words[self.word]
        mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return np.unique(mixed ^ (mixed >> np.uint64(32)), return_index=True, return_inverse=True)


def _blocks_in(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield _Block(batch.slice(k, 1).to_pylist()[0])


def _question_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    part, block, keys, amounts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(block, pa.int64()), pa.array(keys, pa.binary()),
         pa.array(amounts, pa.binary())], names=["part", "block", "keys", "amounts"])


def _ask_words(parts: int):
    def ask(batches):
        for b in _blocks_in(batches):
            seen = np.bincount(b.word[b.learned], minlength=len(b.words))
            yield _question_batch(questions(b.row["block"], b.words, seen, parts))
    return ask


def _ask_pairs(parts: int):
    def ask(batches):
        for b in _blocks_in(batches):
            keys, _, pair = b.pairs()
            yield _question_batch(questions(b.row["block"], keys, np.bincount(pair[b.learned], minlength=len(keys)),
                                            parts))
    return ask


# ---- chances -----------------------------------------------------------------

def _alone(seen: np.ndarray, words: Discounts) -> np.ndarray:
    """Chance of each word on its own; a word never seen in training has that of all unknown ones."""
    total, freed = (words.total, words.freed) if words.freed > 0 else (words.total + 1, 1)
    return np.where(seen > 0, words.of(seen), freed) / total


def _ask_contexts(parts: int, words: Discounts, pairs: Discounts):
    """For each word: what its pairs' discounts free, and the chance alone of all words seen behind it.

    Both travel as one complex number.  Each pair is counted by the first block that holds it.
    """

    def ask(batches):
        for b in _blocks_in(batches):
            alone = _alone(_joined(b.row["word_answers"], "amounts", np.int64), words)
            _, at, _ = b.pairs()
            seen = _joined(b.row["pair_answers"], "amounts", np.int64)
            mine = np.flatnonzero((seen > 0) & (_joined(b.row["pair_answers"], "first", np.uint8) > 0))
            before, word = b.before[at[mine]], b.word[at[mine]]
            freed = np.bincount(before, seen[mine] - pairs.of(seen[mine]), len(b.words))
            behind = np.bincount(before, alone[word], len(b.words))
            yield _question_batch(questions(b.row["block"], b.words, freed + 1j * behind, parts))
    return ask


def _score(words: Discounts, pairs: Discounts):
    """Scores of the texts of each block, once all its questions are answered."""

    def score(batches):
        for b in _blocks_in(batches):
            known = _joined(b.row["word_answers"], "amounts", np.int64)
            share = _joined(b.row["context_answers"], "amounts", np.float64)[b.before]
            _, _, pair = b.pairs()
            seen = _joined(b.row["pair_answers"], "amounts", np.int64)[pair]
            often = known[b.before]  # every word is followed by another or by the end of its text
            alone = _alone(known, words)[b.word]
            behind = np.where(seen > 0, pairs.of(seen), np.abs(share) * alone) / np.maximum(often + (share < 0), 1)
            chance = np.where(often > 0, behind, alone)
            base = np.log10((known + 1) / (words.total + words.kinds + 1))[b.word]
            yield pa.RecordBatch.from_arrays([
                pa.array(b.row["doc_ids"], pa.int64()), pa.array(b.row["held_out"], pa.bool_()),
                pa.array(b.ends - b.starts, pa.int64()),
                pa.array(np.add.reduceat((known > 0)[b.word].astype(np.int64), b.starts), pa.int64()),
                pa.array(np.add.reduceat(base, b.starts)),
                pa.array(np.add.reduceat(np.log10(chance), b.starts))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Base-10 log probability of each text under a model of all texts that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words, each count raised by one) and score
    (the model's).  Words are what stands between ASCII white space, with A-Z
    lower-cased; each text ends with one more token.  A null text counts as
    empty; where ``held_out`` is null, the text is learned from.  Each row has a
    result of its own, repeated rows too, and columns other than doc_id and text
    are left out.  No rows give no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    rows.mapInArrow(_to_blocks, _BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    parts = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_RANGE

    def table(asking: DataFrame, ask, name: str, kind=np.int64, finish=_whole_counts) -> DataFrame:
        return count_table(asking.mapInArrow(ask, _QUESTIONS), f"{folder}/{name}", kind, finish)

    word_table = table(blocks, _ask_words(parts), "words")
    pair_table = table(blocks, _ask_pairs(parts), "pairs")
    words, pairs = _discounts(word_table), _discounts(pair_table)
    answers = _by_block(word_table, "word_answers").join(_by_block(pair_table, "pair_answers"), "block")
    contexts = table(blocks.join(answers, "block"), _ask_contexts(parts, words, pairs), "contexts", np.complex128,
                     _backoff_shares)
    answers = answers.join(_by_block(contexts, "context_answers"), "block")
    return (blocks.join(answers, "block").mapInArrow(_score(words, pairs), SCORES)
            .withColumn("train_tokens", F.lit(words.total).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents; a seventh of them, by the CRC-32 of the id's digits, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents(spark, data_dir), held_out)
