"""Chat formatting: who speaks in a raw transcript, and its turns in one canonical form.

A hidden Markov model runs over the lines of a transcript.  Its states say who
speaks and whether the line opens a turn; what it sees of a line is its speaker
marker, whether a blank line stands before it, whether it asks something, and
its length.  The model is counted from transcripts whose speakers are known, and
the Viterbi path then recovers speakers where markers are missing or unknown.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
# Names that speakers go by in common transcript formats.
SPEAKERS = {
    "system": "system", "context": "system", "note": "system",
    "user": "user", "human": "user", "you": "user", "question": "user", "q": "user", "instruction": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant",
    "response": "assistant",
}
MARKER = re.compile(r"\s*[#*<\[|]*\s*([^\W\d_]{1,12})\s*[*>\]|]*\s*(?::[*]*|(?<=[>\]|]))\s*")
TURN = "<|{role}|>\n{text}\n"


class Line(NamedTuple):
    text: str
    seen: tuple[str, ...]
    blanks: tuple[str, ...]


class SpeakerModel(NamedTuple):
    """Log probabilities: of the first state, of state after state, and of each thing seen in a state."""

    first: dict[tuple, float]
    next: dict[tuple, float]
    emit: dict[tuple, float]


def lines_of(transcript: str | None) -> list[Line]:
    """Lines with text, without their speaker marker, what the model sees of them, and the blank lines before them."""
    lines, after_blank, blanks = [], "start", []
    for raw in (transcript or "").split("\n"):
        if not raw.strip():
            after_blank = "blank" if lines else "start"
            blanks.append(raw)
            continue
        marker = MARKER.match(raw)
        name = marker and marker[1].lower()
        known = SPEAKERS.get(name)
        text = raw[marker.end():] if known else raw
        length = min(3, len(text) // 60)
        lines.append(Line(text, (f"marker {known or ('other' if marker else 'none')}", f"before {after_blank}",
                                 f"asks {text.rstrip().endswith('?')}", f"length {length}"), tuple(blanks)))
        after_blank, blanks = "line", []
    return lines


def _events(transcript: str, roles: list[str]) -> Iterator[tuple]:
    """What one transcript with known speakers adds to the counts; ``roles`` has ``role`` or ``+role``
    for every line with text, + where it opens a turn."""
    states = [(role.lstrip("+"), role.startswith("+")) for role in roles]
    for at, (state, line) in enumerate(zip(states, lines_of(transcript))):
        yield ("next", states[at - 1], state) if at else ("first", state)
        yield from (("emit", state, seen) for seen in line.seen)


def fit_speakers(known: DataFrame) -> SpeakerModel:
    """Count the model from ``known``: transcript, and roles of its lines as ``role`` or ``+role``.

    The counts are summed on the cluster; what comes back is as small as the model.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for transcript, roles in zip(batch["transcript"].to_pylist(), batch["roles"].to_pylist()):
                counts.update(map(repr, _events(transcript, roles or [])))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                          pa.array(counts.values(), pa.int64())], names=["event", "n"])

    rows = known.select("transcript", "roles").mapInArrow(counted, "event string, n long")
    return _probabilities({r["event"]: r["n"] for r in rows.groupBy("event").agg(F.sum("n").alias("n")).collect()})


def _probabilities(counts: dict[str, int]) -> SpeakerModel:
    """Logs of the counted shares, each possible event counted half a time more."""
    def logs(events: list[tuple]) -> dict[tuple, float]:
        seen = [counts.get(repr(e), 0) + 0.5 for e in events]
        return {e[1:]: math.log(n / sum(seen)) for e, n in zip(events, seen)}

    kinds = ([f"marker {x}" for x in (*ROLES, "other", "none")], [f"before {x}" for x in ("start", "blank", "line")],
             [f"asks {x}" for x in (True, False)], [f"length {x}" for x in range(4)])
    follow, emit = {}, {}
    for state in STATES:
        follow |= logs([("next", state, after) for after in STATES])
        for kind in kinds:
            emit |= logs([("emit", state, seen) for seen in kind])
    first = {e[0]: p for e, p in logs([("first", state) for state in STATES]).items()}
    return SpeakerModel(first, follow, emit)


def speakers(lines: list[Line], model: SpeakerModel) -> list[tuple[str, bool]]:
    """The likeliest states of a transcript's lines: role, and whether a turn opens."""
    best, back = {}, []
    for at, line in enumerate(lines):
        emitted = {s: sum(model.emit[s, seen] for seen in line.seen) for s in STATES}
        if not at:
            best = {s: model.first[s] + emitted[s] for s in STATES}
            continue
        came = {s: max(STATES, key=lambda before: best[before] + model.next[before, s]) for s in STATES}
        best = {s: best[came[s]] + model.next[came[s], s] + emitted[s] for s in STATES}
        back.append(came)
    path = [max(best, key=best.get)] if best else []
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1]


def turns_of(transcript: str | None, model: SpeakerModel) -> list[tuple[str, str]]:
    """(role, text) of each turn, blank lines inside it kept; the first line opens one, whatever the model says."""
    lines, turns = lines_of(transcript), []
    for line, (role, opens) in zip(lines, speakers(lines, model)):
        if opens or not turns or turns[-1][0] != role:
            turns.append((role, [line.text]))
        else:
            turns[-1][1].extend((*line.blanks, line.text))
    return [(role, "\n".join(text)) for role, text in turns]


def format_chats(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """conv_id, roles (one for each turn, joined by commas), n_turns and chat, the canonical form.

    Takes ``conv_id`` and ``transcript`` and ignores other columns.  A null or
    blank transcript has no turns and an empty chat.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chats = [turns_of(t.as_py(), model) for t in batch["transcript"]]
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], pa.array([",".join(role for role, _ in c) for c in chats], pa.string()),
                pa.array([len(c) for c in chats], pa.int64()),
                pa.array(["".join(TURN.format(role=role, text=text) for role, text in c) for c in chats],
                         pa.string())], names=["conv_id", "roles", "n_turns", "chat"])

    return transcripts.selectExpr("CAST(conv_id AS long) AS conv_id", "transcript").mapInArrow(
        formatted, "conv_id long, roles string, n_turns long, chat string")
