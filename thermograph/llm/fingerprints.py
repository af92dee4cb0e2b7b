"""Document fingerprints from prefix hashes.

Prefix hashes of a text are its polynomial hashes up to every character, modulo
a prime.  They give the hash of any span in one step, so spans of two texts can
be compared without reading them, and the longest common extension of two
places is found by binary search.  A fingerprint keeps the hash of the whole
text, those of its beginnings and endings at growing lengths, and the least
hashes among all its short spans.  The ends tell how much two texts share up to
their first and after their last difference.  Which short spans are kept depends
on their content alone, so those of near copies are mostly the same however many
edits lie between, and tell how much is shared there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
STEPS_PER_DOUBLING = 6
RUNG_DIGITS = 5
SPAN = 16
KEPT_SPANS = 64


@lru_cache(maxsize=128)
def _powers(prime: int, base: int, doublings: int) -> np.ndarray:
    """base ** 0, 1, ... modulo prime, 2 ** doublings of them."""
    powers = np.ones(1, dtype=np.uint64)
    for k in range(doublings):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << k, prime)) % np.uint64(prime)])
    return powers


class PrefixHashes:
    """Hashes of every span of a text, equal for equal spans wherever they stand."""

    def __init__(self, text: str, which: int = 0):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        self.prime, base = PRIMES[which], BASES[which]
        doublings = max(12, len(codes).bit_length())
        self.back = _powers(self.prime, pow(base, -1, self.prime), doublings)
        terms = (codes + np.uint64(1)) * _powers(self.prime, base, doublings)[:len(codes)] % np.uint64(self.prime)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms) % np.uint64(self.prime)])

    def __len__(self) -> int:
        return len(self.sums) - 1

    def spans(self, starts: np.ndarray | slice | int, ends: np.ndarray | slice | int) -> np.ndarray:
        """Hashes of the spans from ``starts`` up to, not including, ``ends``."""
        prime = np.uint64(self.prime)
        return (self.sums[ends] + prime - self.sums[starts]) * self.back[starts] % prime

    def least_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The least distinct hashes of spans of ``SPAN`` characters in rising order, and where each first starts."""
        n = len(self) - SPAN + 1
        if n < 1:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = self.spans(slice(0, n), slice(SPAN, None))
        # Twice as many as are kept lie below this limit, unless spans repeat a lot.
        low = np.flatnonzero(hashes < np.uint64(2 * KEPT_SPANS * self.prime // n))
        least, first = np.unique(hashes[low], return_index=True)
        if len(least) < KEPT_SPANS:
            least, first = np.unique(hashes, return_index=True)
            return least[:KEPT_SPANS], first[:KEPT_SPANS]
        return least[:KEPT_SPANS], low[first[:KEPT_SPANS]]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Characters that both texts share from two places on."""
        return _last_true(lambda n: self.spans(start, start + n) == other.spans(other_start, other_start + n),
                          min(len(self) - start, len(other) - other_start))


def _last_true(holds: Callable[[int], bool], most: int) -> int:
    """The largest n up to ``most`` that ``holds``, which is true of 0 and of all below one that holds."""
    low = 0
    while low < most:
        middle = (low + most + 1) // 2
        low, most = (middle, most) if holds(middle) else (low, middle - 1)
    return low


@lru_cache(maxsize=64)
def rungs(bits: int) -> np.ndarray:
    """Lengths at which beginnings and endings are compared, below 2 ** bits."""
    return np.unique(np.floor(2.0 ** (np.arange(bits * STEPS_PER_DOUBLING) / STEPS_PER_DOUBLING)).astype(np.int64))


def _rungs_within(n: int) -> np.ndarray:
    lengths = rungs(n.bit_length())
    return lengths[lengths <= n]


def fingerprint_of(text: str | None) -> str:
    """``length.whole.beginnings.endings.spans`` in hexadecimal; a null text counts as empty.

    Each of the spans has eight digits for its hash and two for its place, in 256ths of the text.
    """
    first, second = PrefixHashes(text or ""), PrefixHashes(text or "", 1)
    n = len(first)
    lengths = _rungs_within(n)
    ends = [first.spans(0, lengths), first.spans(n - lengths, n)]
    cut = (1 << 4 * RUNG_DIGITS) - 1
    least, starts = first.least_spans()
    places = (starts + SPAN // 2) * 256 // max(n, 1)
    return ".".join([f"{n:x}", f"{int(first.spans(0, n)):08x}{int(second.spans(0, n)):08x}",
                     *("".join(f"{h & cut:0{RUNG_DIGITS}x}" for h in side.tolist()) for side in ends),
                     (least.astype(">u4").astype(">u8") << np.uint64(8) | places.astype(np.uint64)).astype(">u8")
                     .view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()])


def likeness_of(a: str, b: str) -> float:
    """Share of the longer text that the other one has too, 1 for equal texts.

    Binary search finds the longest equal beginning and ending among the kept
    lengths.  What lies between them in the longer text counts by the share of
    its kept spans that the other text has as well.
    """
    if a == b:
        return 1.0
    sides_a, sides_b = sorted((a.split("."), b.split(".")), key=lambda sides: int(sides[0], 16), reverse=True)
    longer, shorter = int(sides_a[0], 16), int(sides_b[0], 16)
    lengths = _rungs_within(shorter)
    ends = []
    for x, y in zip(sides_a[2:4], sides_b[2:4]):
        def same(k: int) -> bool:
            return x[RUNG_DIGITS * (k - 1):RUNG_DIGITS * k] == y[RUNG_DIGITS * (k - 1):RUNG_DIGITS * k]

        k = _last_true(same, len(lengths))
        ends.append(int(lengths[k - 1]) if k else 0)
    between = longer - sum(ends)
    if between <= 0 or not shorter:
        return shorter / longer
    spans_a, spans_b = sides_a[4], sides_b[4]
    others = {spans_b[k:k + 8] for k in range(0, len(spans_b), 10)}
    # Above the last hash of a full list, nobody knows whether its text has a span.
    known = spans_b[-10:-2] if len(others) == KEPT_SPANS else "g"
    low, high = ends[0] * 256 / longer, (longer - ends[1]) * 256 / longer
    inner = [span in others for k, place in enumerate(bytes.fromhex(spans_a)[4::5])
             if low <= place < high and (span := spans_a[10 * k:10 * k + 8]) <= known]
    shared = sum(ends) + (between * sum(inner) / len(inner) if inner else 0)
    return min(shared, shorter) / longer


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each whole text."""
    return pa.array([fingerprint_of(t.as_py()) for t in text], pa.string())


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: how alike two texts are by their fingerprints, 0 to 1; null if either is."""
    return pa.array([None if x is None or y is None else likeness_of(x, y)
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
