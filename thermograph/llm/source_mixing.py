"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words.  Longer documents are worth more: how
often one is expected in the mix grows with the fourth root of its size class.
Whole expected copies are certain; what is left over is each document's chance
in a sample without replacement.  Documents are ranked by the random odds of a
uniform number divided by the odds of their inclusion, and the lowest ranks are
taken until the words of the sample reach the target.  The random numbers are
hashes of the documents, so a rerun takes the same ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.llm.tables import WORD_PATTERN, documents
from thermograph.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
RANK_BANDS = 4096


def source_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, the null source last, weigh ``weights`` in turn
    and share the total size.  No target exceeds ``most_copies`` times its
    source's size; what is cut off is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode()))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(order)}
    most = {name: float(most_copies * size) for name, size in order}
    left, open_weight, targets = float(sum(size for _, size in order)), sum(weight.values()), {}
    for name in sorted(most, key=lambda s: most[s] / weight[s]):  # the first to reach its limit first
        targets[name] = min(most[name], left * weight[name] / open_weight)
        left -= targets[name]
        open_weight -= weight[name]
    return targets


def expected_copies(classes: dict[int, int], target: float, most_copies: int = MOST_COPIES) -> dict[int, float]:
    """How often documents of each size class are expected in the mix, so that their words make up ``target``.

    ``classes`` has the words of each class k, whose sizes start at 2 ** k.
    Copies grow with the fourth root of 2 ** k, up to ``most_copies``.
    """
    found, left = {}, dict(classes)
    for k in sorted(classes, reverse=True):  # the first to reach the limit first
        scale = target / max(1e-9, sum(2 ** (j / 4) * words for j, words in left.items()))
        found[k] = min(float(most_copies), scale * 2 ** (k / 4))
        if found[k] < most_copies:
            return found | {j: scale * 2 ** (j / 4) for j in left}
        target -= found[k] * left.pop(k)
    return found


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _draws(docs: DataFrame, seed: int) -> dict[str, Column]:
    """Each document's size and its random number, between 0 and 1 with both excluded."""
    digest = F.xxhash64("doc_id", "text", F.lit(seed))
    return {"size": word_count(F.col("text")),
            "draw": (F.pmod(digest, F.lit(1 << 52)) + 0.5) / float(1 << 52)}


def size_class(size: Column) -> Column:
    """The k for which a size lies from 2 ** k up to 2 ** (k + 1); 0 for no size."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)) + 0.5)).cast("int")


def _rank(draw: Column, chance: Column) -> Column:
    """Pareto order: odds drawn over odds of inclusion; null when no sample is taken."""
    return F.when((chance > 0) & (chance < 1), (draw / (1 - draw)) / (chance / (1 - chance)))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """What to take from each source of ``sized`` (source, size, draw), a row per source and size class.

    ``whole_copies`` of every document, one more of those ranked before
    ``cut_rank``, and one more of the document at ``extra_rank``: the one whose
    size best fills the gap that the sample leaves.  Only the list of sources
    passes through the driver.
    """
    classes: dict[str | None, dict[int, int]] = {}
    for source, k, words in (sized.groupBy("source", size_class(F.col("size"))).agg(F.sum("size")).collect()):
        classes.setdefault(source, {})[k] = words
    sizes = [(name, sum(words.values())) for name, words in classes.items()]
    targets = source_targets(sizes, weights, most_copies)
    rows = []
    for name, size in sizes:
        copies = expected_copies(classes[name], targets[name], most_copies)
        whole = {k: math.floor(n + 1e-9) for k, n in copies.items()}
        wanted = targets[name] - sum(whole[k] * words for k, words in classes[name].items())
        rows += [(name, k, size, targets[name], whole[k], max(0.0, wanted), max(0.0, n - whole[k]))
                 for k, n in copies.items()]
    sources = sized.sparkSession.createDataFrame(
        rows, "of_source string, of_class int, source_size long, target double, whole_copies int, wanted double, "
        "chance double")
    ranked = (sized.join(sources, _in_plan())
              .withColumn("rank", _rank(F.col("draw"), F.col("chance")))
              .where("rank IS NOT NULL")
              .withColumn("band", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BANDS)))
    # The band of ranks in which the wanted words are reached, then the place within it.
    by_source = Window.partitionBy("of_source")
    bands = (ranked.groupBy("of_source", "wanted", "band").agg(F.sum("size").alias("words"))
             .withColumn("upto", F.sum("words").over(by_source.orderBy("band")))
             .where("upto > wanted")
             .withColumn("first", F.min("band").over(by_source)).where("band = first")
             .select(F.col("of_source").alias("cut_source"), F.col("band").alias("cut_band"),
                     (F.col("upto") - F.col("words")).alias("before")))
    at_cut = F.col("of_source").eqNullSafe(F.col("cut_source"))
    cuts = (ranked.join(bands, at_cut & (F.col("band") == F.col("cut_band")))
            .withColumn("upto", F.col("before") + F.sum("size").over(by_source.orderBy("rank")))
            .groupBy("cut_source")
            .agg(F.min(F.when(F.col("upto") > F.col("wanted"), F.col("rank"))).alias("cut_rank"),
                 F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))).alias("reached"),
                 F.first("before").alias("before"), F.first("wanted").alias("cut_wanted"))
            .select("cut_source", "cut_rank",
                    (F.col("cut_wanted") - F.coalesce("reached", "before")).alias("gap")))
    miss = F.abs(F.col("size") - F.col("gap"))
    extras = (ranked.join(cuts, at_cut & (F.col("rank") >= F.col("cut_rank")))
              .where(miss < F.col("gap")).groupBy("cut_source")
              .agg(F.min(F.struct(miss.alias("miss"), "rank")).alias("best"))
              .select(F.col("cut_source").alias("extra_source"),
                      F.col("best.rank").alias("extra_rank")))
    return cut_lineage(
        sources.join(cuts, at_cut, "left")
        .join(extras, F.col("of_source").eqNullSafe(F.col("extra_source")), "left")
        .select("of_source", "of_class", "source_size", "target", "whole_copies", "chance", "cut_rank",
                "extra_rank"))


def _in_plan() -> Column:
    return F.col("source").eqNullSafe(F.col("of_source")) & (size_class(F.col("size")) == F.col("of_class"))


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``copies``, how often each document is taken."""
    rank = _rank(F.col("draw"), F.col("chance"))
    sampled = F.coalesce((rank < F.col("cut_rank")) | (rank == F.col("extra_rank")), F.lit(False))
    return (sized.join(plan, _in_plan())
            .withColumn("copies", F.col("whole_copies") + sampled.cast("int")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Each document's part in a mix: doc_id, source, size, source_size, target, copies, taken.

    Takes ``doc_id``, ``source`` and ``text`` and ignores other columns.
    ``copies`` is how often the whole document is taken (0 to ``most_copies``)
    and ``taken`` the words that makes.  A null text has size 0.  Rows equal in
    id and text are taken or left together.  An empty table gives an empty mix.
    """
    sized = cut_lineage(docs.select("doc_id", "source", *(
        c.alias(name) for name, c in _draws(docs, seed).items())))
    return _with_copies(sized, mixing_plan(sized, weights, most_copies)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def draw_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
             most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it."""
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    drawn = docs.select(kept, "source", *(
        c.alias(name) for name, c in _draws(docs, seed).items()))
    sized = cut_lineage(drawn.select("source", "size", "draw"))
    return (_with_copies(drawn, mixing_plan(sized, weights, most_copies))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all stored documents: what each contributes to its source's target."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
