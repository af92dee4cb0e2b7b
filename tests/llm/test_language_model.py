"""The language model against a plain statement of its rules, on texts made up for the tests."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thermograph.llm import katz_backoff

SCHEMA = "doc_id long, text string, held_out string, block long, tokens int"
VERSE = "the cat saw the dog and the dog saw a cat while a bird sang to the cat and to the dog in the old yard"


def texts():
    words = VERSE.split()
    made = [" ".join(words[(k * j * j + j) % len(words)] for j in range(k % 37)) for k in range(60)]
    made += [None, "", " \n\t ", "THE Cat", "Été été x y \x1c z", VERSE, VERSE, "unseen words only",
             " ".join(f"w{k % 400}" for k in range(9000))]
    return list(enumerate(made)) + [(3, made[3]), (None, VERSE)]


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "\n"]


def plain_model(rows):
    """Chance of a word after another, stated pair by pair."""
    words, pairs = Counter(), Counter()
    for _, text in rows:
        words.update(tokens(text))
        pairs.update(zip(["\n", *tokens(text)], tokens(text)))

    def discounted(counts):
        kinds = Counter(counts.values())
        kept = katz_backoff.good_turing([kinds[k] for k in range(1, 7)])
        return {key: float(kept[n]) if n < len(kept) else n for key, n in counts.items()}
    kept, kept_pairs, total = discounted(words), discounted(pairs), sum(words.values())
    free = total - sum(kept.values())
    if free < 1e-9:
        total, free = total + 1, 1

    def alone(word):
        return kept.get(word, free) / total
    behind = {}
    for first, second in pairs:
        behind.setdefault(first, []).append(second)

    def chance(first, second):
        if first not in behind:
            return alone(second)
        seen = behind[first]
        count = sum(pairs[first, w] for w in seen)
        left = count - sum(kept_pairs[first, w] for w in seen)
        if left < 1e-9:
            count, left = count + 1, 1
        if second in seen:
            return kept_pairs[first, second] / count
        return left / count * alone(second) / (1 - sum(map(alone, seen)))
    return words, chance


@pytest.mark.parametrize("block, part", [(4_000_000, 4_000_000), (300, 500)])
def test_scores_equal_the_plain_model(spark, monkeypatch, block, part):
    monkeypatch.setattr(katz_backoff, "TOKENS_PER_BLOCK", block)
    monkeypatch.setattr(katz_backoff, "TOKENS_PER_RANGE", part)
    rows = texts()
    docs = spark.createDataFrame([(k, t, "x", 1, 2) for k, t in rows], SCHEMA).repartition(3)
    got = katz_backoff.score_texts(docs, F.col("doc_id") % 5 == 2).collect()
    words, chance = plain_model([(k, t) for k, t in rows if k is None or k % 5 != 2])
    total = sum(words.values())
    vocabulary = [*words, "never seen"]
    for first in ["\n", "the", "cat", "w7", "never seen"]:
        assert math.isclose(sum(chance(first, w) for w in vocabulary), 1, abs_tol=1e-9)
    want = Counter()
    for k, text in rows:
        seen = tokens(text)
        want[k, k is not None and k % 5 == 2, len(seen), sum(w in words for w in seen), total,
             round(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in seen), 6),
             round(sum(math.log10(chance(a, b)) for a, b in zip(["\n", *seen], seen)), 6)] += 1
    assert Counter((*tuple(r)[:5], round(r.base_score, 6), round(r.score, 6)) for r in got) == want


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1, 2)], SCHEMA)
    assert katz_backoff.score_texts(docs.where("false"), F.lit(False)).collect() == []
    row = katz_backoff.score_texts(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
