"""Quality by weak supervision: rules vote, and their agreement tells how far to trust each.

Every rule calls a document good (1), bad (-1) or abstains (0).  Most faults are
judged twice, by a strict rule and by a lenient one.  A latent class model with
independent rules is fitted by expectation maximisation: it learns how often
each rule calls good documents and bad ones bad, without any labels.  A
document's quality is then the posterior probability of the good class.  So one
doubtful vote doesn't reject a text, while votes that back each other do.

All work on documents is Spark SQL expressions.  The fit itself sees only how
many documents gave each combination of votes, a number that the rules bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import documents, words_of
from thermograph.session import cut_lineage

WINDOW_WORDS = 5
MIN_WORDS = 10
SYMBOLS = "#*$%&|<>"
# Before the first step of the fit, texts with fewer bad votes than this count as good.
BAD_VOTES = 2
TRUST = 0.9
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside a window of words that occurs twice or more in the text, first one included.

    Windows are compared by 64-bit hashes.  Texts without a repeated window,
    nearly all, are settled by one hash set; the others sort their windows.
    """
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, window))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return bind(ordered, lambda s: bind(F.sort_array(F.transform(F.filter(
            s, lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"])
                             | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])), total))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: bind(windows(h), lambda x: F.when(
        F.size(F.array_distinct(x)) < F.size(x), covered(x)).otherwise(0)))


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules judge, all long; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (see :func:`repeated_words`) and n_capitals.
    """
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {name: value.cast("long") for name, value in {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }.items()}


def votes() -> dict[str, Column]:
    """Each rule's vote on a row with the columns of :func:`measures`."""
    words, chars = F.col("n_words"), F.col("word_chars")

    def vote(bad: Column) -> Column:
        return F.when(bad, -1).otherwise(1)
    found = {"short": vote(words < 50), "tiny": vote(words < MIN_WORDS)}
    shares = {"symbols": ("n_symbols", words, 50, 10), "repeats": ("n_repeat_words", words, 20, 5),
              "lines": ("n_dup_lines", words, 100, 20), "capitals": ("n_capitals", chars, 10, 4)}
    judged = {}
    for name, (count, whole, strict, lenient) in shares.items():
        judged[f"some_{name}"] = F.col(count) * strict > whole
        judged[f"many_{name}"] = F.col(count) * lenient > whole
    judged["odd_word_length"] = ~chars.between(words * 3, words * 10)
    judged["wild_word_length"] = ~chars.between(words * 2, words * 15)
    return found | {name: F.when(words == 0, 0).otherwise(vote(bad)) for name, bad in judged.items()}


def fit_votes(counts: dict[tuple[int, ...], int], steps: int = 60) -> tuple[float, list[dict[int, float]]]:
    """Expectation maximisation over counted vote combinations.

    Returns the log odds that a document is good before any vote, and what
    each rule's vote adds to them; an abstention adds nothing.  The fit starts
    from the belief that documents with ``BAD_VOTES`` bad votes or more are bad.
    """
    good = {v: 1 - TRUST if v.count(-1) >= BAD_VOTES else TRUST for v in counts}
    prior, adds = 0.0, [{vote: 0.0 for vote in (-1, 0, 1)} for _ in next(iter(counts), ())]
    for _ in range(steps if counts else 0):
        right = 1 + sum(n * good[v] for v, n in counts.items())
        wrong = 1 + sum(n * (1 - good[v]) for v, n in counts.items())
        prior = math.log(right / wrong)
        for k, add in enumerate(adds):
            # Documents of each class by this rule's vote, one more of each so that no chance is 0.
            seen = {vote: (1 + sum(n * good[v] for v, n in counts.items() if v[k] == vote),
                           1 + sum(n * (1 - good[v]) for v, n in counts.items() if v[k] == vote)) for vote in (-1, 1)}
            spoke = [seen[-1][c] + seen[1][c] for c in (0, 1)]
            for vote, (of_good, of_bad) in seen.items():
                add[vote] = math.log(of_good / spoke[0]) - math.log(of_bad / spoke[1])
        good = {v: _chance(prior + sum(add[vote] for add, vote in zip(adds, v))) for v in counts}
    return prior, adds


def _chance(log_odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, log_odds))))


def _verdicts(measured: DataFrame) -> dict[str, Column]:
    """Columns base_failed, quality and kept for rows with measures, from a fit to all of them."""
    rules = votes()
    counts = {tuple(r[:-1]): r[-1] for r in
              measured.select(*(v.alias(k) for k, v in rules.items()))
              .groupBy(*rules).count().collect()}
    prior, adds = fit_votes(counts)
    log_odds = F.lit(prior)
    for vote, add in zip(rules.values(), adds):
        log_odds += F.when(vote == 1, add[1]).when(vote == -1, add[-1]).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-log_odds))
    return {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= 0.5)}


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: doc_id, the counts, base_failed, kept, quality.

    Takes ``doc_id`` and ``text`` and ignores other columns.  ``base_failed``
    marks texts of under 10 words, null and empty ones included, and texts with
    over a fifth of their words in repeated passages; they are never kept.
    """
    measured = cut_lineage(docs.select(
        "doc_id", *(value.alias(name) for name, value in measures(F.col("text")).items())))
    verdicts = _verdicts(measured)
    return measured.select("doc_id", *MEASURES, *(
        verdicts[name].alias(name) for name in ("base_failed", "kept", "quality")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    measured = F.struct(*(value.alias(name) for name, value in measures(F.col("text")).items()))
    # Exploding keeps the optimizer from writing the measures out again in every rule that reads them.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.explode(F.array(measured)).alias("measured")).select("row", "measured.*")
    verdicts = _verdicts(cut_lineage(rows.drop("row")))
    return rows.where(verdicts["kept"]).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all stored documents."""
    return judge_quality(documents(spark, data_dir))
