"""Thinning: keep only the readings that the others can't reproduce.

A line over time between two kept readings stands for all readings between them, as long as
none lies further from it than the tolerance.  From each kept reading the next one is the
furthest that such a line can lead to, so dropping any single further one would break the rule.

A busy machine spreads over many partitions, which are thinned apart.  That leaves readings on
both sides of every border which nothing but the border made necessary.  Small groups settle
them: they get the kept readings next to the borders, and of the dropped ones between those
only the corners of their convex hull, which decide whether a line passes near all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import inf, isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.operators.readings import READING_COLUMNS
from thermograph.session import cut_lineage

TOLERANCE = 0.5
# Kept readings on each side of a border that may take part in settling it.
MARGIN = 32
# Partitions whose borders one group settles; the next pass joins as many groups.
FAN_IN = 64

_PART = ("log_id bigint, equipment_id bigint, current_temp double, micros bigint, part int, "
         "kept boolean, edge boolean, gap boolean, spent boolean")


def thin_history(telemetry: DataFrame, tolerance: float = TOLERANCE, margin: int = MARGIN
                 ) -> DataFrame:
    """The stored readings without those that the remaining ones reproduce within ``tolerance``.

    Readings count once per ``log_id`` and are ordered per machine by ``(ts, log_id)``.  Each
    machine's first and last readings stay, as do readings that aren't finite; no line leads to
    those or past them.  Between two kept readings of the same time, the earlier one stands for
    the others.  Readings without a time all stay.  An empty table gives an empty one.

    ``margin`` is how many kept readings on each side of a partition border are looked at
    first.  Where changes reach further, the work is done again with more of them.
    """
    parts = cut_lineage(
        telemetry.where("ts IS NOT NULL").select(*READING_COLUMNS)
        .repartitionByRange("equipment_id", "ts", "log_id")
        .sortWithinPartitions("equipment_id", "ts", "log_id")
        .select("log_id", "equipment_id", "current_temp", F.unix_micros("ts").alias("micros"),
                F.spark_partition_id().alias("part"))
        .mapInArrow(partial(_thin_partition, tolerance=tolerance, margin=margin), _PART))
    kept = parts.where("kept")
    edges = parts.where("edge")
    last = edges.agg(F.max("part")).first()[0] or 0
    width = 1
    while width <= last:
        width *= FAN_IN
        edges = cut_lineage(
            edges.groupBy("equipment_id", F.floor(F.col("part") / width))
            .applyInArrow(lambda rows: _settle_borders(rows, tolerance, margin), _PART))
        if edges.where("spent").limit(1).count():
            return thin_history(telemetry, tolerance, margin * 4)
        kept = kept.join(edges.where("NOT kept"), "log_id", "left_anti")
        edges = edges.where("edge")
    timeless = telemetry.where("ts IS NULL").select(*READING_COLUMNS).dropDuplicates(["log_id"])
    return (kept.withColumn("ts", F.timestamp_micros("micros")).select(*READING_COLUMNS)
            .unionByName(timeless))


def _thin_partition(batches: Iterable[pa.RecordBatch], tolerance: float, margin: int
                    ) -> Iterator[pa.RecordBatch]:
    """Thin each machine's readings in this partition; they arrive in reading order."""
    for readings, at_border in _by_machine(batches):
        ids = readings["log_id"].to_numpy()
        readings = readings.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))
        times, temps = _series(readings)
        kept = [0]
        while kept[-1] < len(times) - 1:
            kept.append(_furthest(times, temps, kept[-1], tolerance))
        edge, gaps = _edges(times, temps, kept, set(), margin) if at_border else (set(), set())
        yield from _marked(readings, edge.union(kept), set(kept), edge, gaps, False).to_batches()


def _by_machine(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """One machine's readings after the other's, and whether other partitions may hold more."""
    held, machine, at_border = [], None, True
    for batch in batches:
        machines = batch.column("equipment_id").to_numpy()
        starts = np.flatnonzero(np.diff(machines, prepend=machines[:1] - 1))
        for start, end in pairwise([*starts.tolist(), len(machines)]):
            if held and machines[start] != machine:
                yield pa.Table.from_batches(held), at_border
                held, at_border = [], False
            machine = machines[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held), True


def _series(readings: pa.Table) -> tuple[Sequence[int], Sequence[float]]:
    """Times and temperatures; a missing temperature counts as one that isn't finite."""
    return (memoryview(readings["micros"].to_numpy()),
            memoryview(readings["current_temp"].to_numpy().astype("float64")))


def _furthest(times: Sequence[int], temps: Sequence[float], start: int, tolerance: float) -> int:
    """The furthest reading that a line from ``start`` reaches while passing near all between.

    Every reading passed narrows the slopes that are left, until there are none.
    """
    time, temp = times[start], temps[start]
    low, high, found = -inf, inf, start + 1
    for k in range(start + 1, len(times)):
        span, change = times[k] - time, temps[k] - temp
        if not isfinite(change):
            break
        if not span:
            found = k
            if abs(change) > tolerance:
                break
            continue
        if low <= change / span <= high:
            found = k
        low, high = max(low, (change - tolerance) / span), min(high, (change + tolerance) / span)
        if low > high:
            break
    return found


def _settle_borders(readings: pa.Table, tolerance: float, margin: int) -> pa.Table:
    """Drop what only borders made necessary, among one machine's readings next to them."""
    readings = readings.sort_by([("micros", "ascending"), ("log_id", "ascending")])
    times, temps = _series(readings)
    before = np.flatnonzero(readings["kept"].to_numpy()).tolist()
    gaps = set(np.flatnonzero(readings["gap"].to_numpy()).tolist())
    kept, start = [], 0
    for k in before:
        if k in gaps:
            start = len(kept)
        kept.append(k)
        while len(kept) - start > 2 and _passes_near(times, temps, kept[-3], kept[-1], tolerance):
            del kept[-2]
    dropped = set(before).difference(kept)
    # Readings next to a gap have neighbours that aren't here, so those that are must stay.
    spent = any(k in gaps and not dropped.isdisjoint(before[max(at - 2, 0):at + 2])
                for at, k in enumerate(before))
    edge, gaps = _edges(times, temps, kept, gaps, margin)
    return _marked(readings, edge | dropped, set(kept), edge, gaps, spent)


def _passes_near(times: Sequence[int], temps: Sequence[float], start: int, end: int,
                 tolerance: float) -> bool:
    """Whether the line between two readings passes near all readings between them."""
    span, change = times[end] - times[start], temps[end] - temps[start]
    slope = change / span if span else 0.0
    return isfinite(change) and all(
        abs(temps[k] - temps[start] - slope * (times[k] - times[start])) <= tolerance
        for k in range(start + 1, end))


def _edges(times: Sequence[int], temps: Sequence[float], kept: list[int], gaps: set[int],
           margin: int) -> tuple[set[int], set[int]]:
    """What the next pass needs: the outer kept readings, and the corners of those between them.

    Also returns the reading before which others are left out, if any are.
    """
    breaks = [at for at, k in enumerate(kept) if k in gaps]
    head = min([margin, *breaks[:1]])
    tail = max([len(kept) - margin, *breaks[-1:]])
    pieces = [kept[:head], kept[tail:]] if breaks or head < tail else [kept]
    edge = {k for piece in pieces for k in piece}
    for piece in pieces:
        for start, end in pairwise(piece):
            edge |= _corners(times, temps, range(start + 1, end))
    return edge, {piece[0] for piece in pieces[1:]}


def _corners(times: Sequence[int], temps: Sequence[float], among: Iterable[int]) -> set[int]:
    """The corners of the convex hull of some readings, by time and temperature."""
    ordered = sorted(among, key=lambda k: (times[k], temps[k]))
    corners = set()
    for side in (1, -1):
        chain = []
        for k in ordered:
            while len(chain) > 1 and side * (
                    (times[chain[-1]] - times[chain[-2]]) * (temps[k] - temps[chain[-2]])
                    - (temps[chain[-1]] - temps[chain[-2]]) * (times[k] - times[chain[-2]])) >= 0:
                chain.pop()
            chain.append(k)
        corners.update(chain)
    return corners


def _marked(readings: pa.Table, shown: set[int], kept: set[int], edge: set[int], gaps: set[int],
            spent: bool) -> pa.Table:
    """The readings at the places ``shown``, each with its marks."""
    places = sorted(shown)
    rows = readings.select(["log_id", "equipment_id", "current_temp", "micros", "part"]).take(places)
    for name, marked in (("kept", kept), ("edge", edge), ("gap", gaps)):
        rows = rows.append_column(name, pa.array([k in marked for k in places], pa.bool_()))
    return rows.append_column("spent", pa.array([spent] * len(places), pa.bool_()))
