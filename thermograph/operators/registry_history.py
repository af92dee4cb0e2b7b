"""Every version of each registry row, by replaying the requests that changed the registry.

Requests depend on each other: a machine must exist to be changed, and a name
must be free to be taken.  Ids and lifetimes follow from counting requests.
Names are settled in rounds over all requests at once: each round assumes the
verdicts of the round before, works out who held each name at the time of each
request, and judges again.  A verdict rests on earlier requests only, so rounds
settle the requests from the first one on, and nothing changes any more once
all are right.  The number of rounds is that of the longest chain of requests
that decide each other, not that of the requests.

The windows run over requests, not readings, and keep running values only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.operators.registry import (parse_request_fields, patch_field_error, registration_field_error,
                                            with_usable_fields)
from thermograph.session import cut_lineage

STORED, ADD, CHANGE, DELETE = -1, 0, 1, 2
FEEDS = {ADD: "registrations", CHANGE: "equipment_patches", DELETE: "removals"}
_DAY_MICROS = 86_400_000_000
_FIELDS = ["name", "max_temp_threshold", "location"]


class History(NamedTuple):
    versions: DataFrame
    outcomes: DataFrame
    registry: DataFrame


def _at(feed: int) -> Column:
    """Place of a request in the replay: by time, then feed, then number."""
    return F.struct("ts", F.lit(feed).alias("feed"), "seq").alias("at")


def _with_lifetimes(requests: DataFrame, equipment: DataFrame) -> DataFrame:
    """Adds ``born`` and ``dies`` of the machine named, and ``exists`` at the time of the request.

    This takes every registration that reaches its name for accepted.
    """
    lives = (equipment.select("equipment_id", F.lit(None).cast(requests.schema["at"].dataType).alias("born"))
             .unionByName(requests.where((F.col("at.feed") == ADD) & F.col("early").isNull())
                          .select("equipment_id", F.col("at").alias("born"))))
    ends = (requests.where((F.col("at.feed") == DELETE) & F.col("early").isNull()).join(lives, "equipment_id")
            .where(F.col("born").isNull() | (F.col("at") > F.col("born")))
            .groupBy("equipment_id").agg(F.min("at").alias("dies")))
    known = lives.join(ends, "equipment_id", "left").withColumn("known", F.lit(True))
    exists = (F.col("known").isNotNull() & (F.col("born").isNull() | (F.col("at") >= F.col("born")))
              & (F.col("dies").isNull() | (F.col("at") <= F.col("dies"))))
    return requests.join(known, "equipment_id", "left").withColumn("exists", exists).drop("known")


def _name_events(requests: DataFrame, equipment: DataFrame) -> DataFrame:
    """Claims of names and deletions that can take effect, with the stored machines they can meet.

    ``key`` is one spelling that stands for all that count as the same name.
    """
    live = requests.where(F.col("exists") & F.col("early").isNull() & F.col("late").isNull()
                          & (F.col("name").isNotNull() | (F.col("at.feed") == DELETE))).select(
        "equipment_id", "at", "name")
    asked = live.where("name IS NOT NULL").select(rules.name_key("name").alias("folded")).distinct()
    stored = equipment.select("equipment_id", F.struct(
        F.lit(None).cast("timestamp").alias("ts"), F.lit(STORED).alias("feed"), F.lit(0).cast("long").alias("seq"))
        .alias("at"), "name")
    met = (stored.join(live.select("equipment_id").distinct(), "equipment_id", "left_semi")
           .unionByName(stored.join(asked, rules.name_key("name") == F.col("folded"), "left_semi")).distinct())
    events = live.unionByName(met).withColumn("folded", rules.name_key("name"))
    keys = events.where("name IS NOT NULL").groupBy("folded").agg(F.min(F.collate("name", "UTF8_BINARY")).alias("key"))
    return events.join(keys, "folded", "left").select("equipment_id", "at", "key", F.lit(True).alias("ok"))


def _judge_names(events: DataFrame) -> DataFrame:
    """One round: ``ok`` again for every event, given the verdicts so far; the old one stays as ``was``."""
    feed = F.col("at.feed")
    machine = Window.partitionBy("equipment_id").orderBy("at")
    earlier = (Window.unboundedPreceding, -1)
    known = events.select(
        "*", F.last(F.when(F.col("ok"), F.col("key")), ignorenulls=True).over(machine.rowsBetween(*earlier)).alias("held"),
        F.coalesce(F.min(F.when(feed == ADD, F.col("ok"))).over(Window.partitionBy("equipment_id")), F.lit(True))
        .alias("registered"))
    kept = F.col("held").eqNullSafe(F.col("key"))
    claims = known.where("key IS NOT NULL").select(
        "*", F.col("key").alias("of"), kept.cast("int").alias("own"), (F.col("ok") & ~kept).cast("int").alias("change"))
    releases = known.where(F.col("ok") & F.col("held").isNotNull() & ~kept).select(
        "*", F.col("held").alias("of"), F.lit(None).cast("int").alias("own"), F.lit(-1).alias("change"))
    holders = F.sum("change").over(Window.partitionBy("of").orderBy("at").rowsBetween(*earlier))
    free = F.coalesce(holders, F.lit(0)) - F.col("own") <= 0
    judged = claims.unionByName(releases).withColumn("free", free).where("own IS NOT NULL").select(
        "equipment_id", "at", "key", F.col("ok").alias("was"),
        ((feed == STORED) | (F.col("free") & ((feed == ADD) | F.col("registered")))).alias("ok"))
    return judged.unionByName(known.where("key IS NULL").select(
        "equipment_id", "at", "key", F.col("ok").alias("was"), F.col("registered").alias("ok")))


def _versions(accepted: DataFrame, equipment: DataFrame) -> DataFrame:
    """Rows as they stood after each accepted request that changed something."""
    machine = Window.partitionBy("equipment_id").orderBy("at")
    stored = equipment.select("equipment_id", F.lit(None).cast(accepted.schema["at"].dataType).alias("at"), *_FIELDS)
    steps = stored.unionByName(accepted.select("equipment_id", "at", *_FIELDS))
    filled = steps.select("equipment_id", "at", F.struct(*(
        F.last(field, ignorenulls=True).over(machine).alias(field) for field in _FIELDS)).alias("row"))
    before = F.lag("row").over(machine)
    kept = filled.withColumn("same", F.row_number().over(machine).cast("int") > 1).withColumn(
        "same", F.col("same") & F.col("row").eqNullSafe(before) & (F.coalesce(F.col("at.feed"), F.lit(STORED)) != DELETE))
    return (kept.where(~F.col("same"))
            .select("equipment_id", "at", "row.*", F.row_number().over(machine).alias("version"),
                    F.col("at.ts").alias("valid_from"), F.lead("at.ts").over(machine).alias("valid_to"))
            .where(F.coalesce(F.col("at.feed"), F.lit(STORED)) != DELETE))
