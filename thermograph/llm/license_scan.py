"""License scans by a positional index of rare words.

Every template is a licence notice with a key phrase that must stand in it.  The
rarest words of each phrase, judged by how few documents hold them, are looked
up in a text; each hit proposes where the phrase would begin, proposals that the
phrase's rare words agree on are compared word for word, and the notice around
a confirmed phrase is scored by the words found at their relative places.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermograph.llm.tables import documents


class Template(NamedTuple):
    label: str
    notice: str
    key_phrase: str
    basic: bool = False


# Licence notices in their usual words; basic ones count wherever their key phrase stands.
TEMPLATES = (
    Template("mit", "released under the mit license", "mit license", True),
    Template("apache", "licensed under the apache license version 2 0", "apache license", True),
    Template("gpl", "this work is licensed under the gnu general public license version 3",
             "general public license", True),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("creative-commons", "licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification",
             "redistribution and use in source and binary forms"),
    Template("mozilla", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
RARE_WORDS = 2
# ASCII that isn't a digit or lower-case letter parts words; text is lower-cased first.
_PARTED = bytes(c if c > 127 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for c in range(256))


def licence_words(text: str | None) -> list[bytes]:
    """Words of a text for licence matching: ASCII digits, letters in lower case, and all other scripts."""
    return (text or "").encode().lower().translate(_PARTED).split()


def document_frequencies(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; a table as small as the templates."""
    vocabulary = {w for t in templates for w in licence_words(t.notice)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(licence_words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    rows = docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").sum("n").collect()
    return {bytes(word): n for word, n in rows}


class RareWordIndex:
    """Postings of each template's rarest key words: word to (template, place in the key phrase)."""

    def __init__(self, frequencies: dict[bytes, int], templates: Sequence[Template] = TEMPLATES):
        self.templates = templates
        self.phrases = [licence_words(t.key_phrase) for t in templates]
        self.notices = [licence_words(t.notice) for t in templates]
        self.offsets = [next(i for i in range(len(n)) if n[i:i + len(p)] == p)
                        for n, p in zip(self.notices, self.phrases)]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, phrase in enumerate(self.phrases):
            rare = sorted(range(len(phrase)), key=lambda i: frequencies.get(phrase[i], 0))[:RARE_WORDS]
            self.needed.append(len(rare))
            for i in rare:
                self.postings[phrase[i]].append((k, i))

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, start of the key phrase, share of the notice in place) of every confirmed phrase."""
        present = self.postings.keys() & words
        if not present:
            return []
        agreed = Counter((k, at - i) for at, word in enumerate(words) if word in present
                         for k, i in self.postings[word])
        found = []
        for (k, start), rare in agreed.items():
            phrase, notice = self.phrases[k], self.notices[k]
            if rare == self.needed[k] and start >= 0 and words[start:start + len(phrase)] == phrase:
                first = start - self.offsets[k]
                same = sum(0 <= first + i < len(words) and words[first + i] == w for i, w in enumerate(notice))
                found.append((k, start, same / len(notice)))
        return found


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licences named in each document.

    Returns doc_id, n_words, n_base (places of basic key phrases), first_word and
    last_word (the smallest and largest of their starts, null without one),
    base_labels and labels (distinct, sorted, joined by commas; empty without one)
    and score, the largest share of a notice found word for word, 0 without one.
    Takes ``doc_id`` and ``text`` and ignores other columns; a null text is empty.
    """
    index = RareWordIndex(document_frequencies(docs, templates), templates)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = licence_words(text.as_py())
                found = index.places(words)
                base = [(start, templates[k].label) for k, start, _ in found if templates[k].basic]
                starts = [start for start, _ in base]
                rows.append((len(words), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({label for _, label in base})),
                             ",".join(sorted({templates[k].label for k, _, _ in found})),
                             max((score for *_, score in found), default=0.0)))
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all stored documents."""
    return scan_licenses(documents(spark, data_dir))
