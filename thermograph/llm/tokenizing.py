"""Token ids of whole texts, remembering the ids of words seen before."""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A space that doesn't stand alone before a word; white space as the tokenizers' patterns see it.
LOOSE_SPACE = (r" (?:[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\z)")
BYTES_AT_ONCE = 8_000_000


class WordwiseTokenizer:
    """Encodes texts through a memory of word ids.

    Both supported kinds of vocabulary cut a text before they merge anything:
    one drops white space, the other joins a single space to the word after it.
    So the ids of a text are the ids of its words in order, and each distinct
    word is encoded once.  Texts with looser spacing, and texts for any other
    tokenizer, are encoded whole.  The memory holds about ``most_words`` words;
    beyond that, those not met for the longest time go first.  Strings of special tokens inside a text count as
    ordinary text.
    """

    def __init__(self, path: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            settings = file.read()
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = True
        self.spacing = _spacing(json.loads(settings))
        self.most_words = most_words
        # Two generations of words, by what stands before the word.
        self.known: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self.older: dict[str, dict[str, bytes]] = {"": {}, " ": {}}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from self._encode_some(texts.slice(start, end - start))

    def _encode_some(self, texts: pa.Array) -> Iterator[bytes]:
        if self.spacing is None:
            return iter(self._ids(texts.to_pylist()))
        if self.spacing == "dropped":
            return iter(self._by_words(texts))
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        whole = iter(self._ids(texts.filter(loose).to_pylist()))
        wordwise = iter(self._by_words(texts.filter(pc.invert(loose))))
        return (next(whole if odd else wordwise) for odd in loose.to_pylist())

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        joined = self.spacing == "joined"
        words = pc.split_pattern(texts, " ") if joined else pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self._known_ids(distinct, " " if joined else "")
        # Every word's ids lie in one array; the text is read off it span by span.
        store = np.frombuffer(b"".join(ids), dtype="<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        order = coded.indices.to_numpy()
        spans = sizes[order]
        ends = np.concatenate([[0], np.cumsum(spans)])
        shift = (np.cumsum(sizes) - sizes)[order] - ends[:-1]
        read = store[np.repeat(shift, spans) + np.arange(ends[-1])].tobytes()
        first = words.offsets.to_numpy()
        bounds = (4 * ends[first]).tolist()
        if not joined:
            return [read[a:b] for a, b in zip(bounds, bounds[1:])]
        # The first word has no space before it.
        starts = self._known_ids([distinct[k] for k in order[first[:-1]].tolist()], "")
        return [start + read[4 * a:b] for start, a, b in zip(starts, ends[first[:-1] + 1].tolist(), bounds[1:])]

    def _known_ids(self, words: list[str], before: str) -> list[bytes]:
        known, older = self.known[before], self.older[before]
        ids = list(map(known.get, words))
        lacking = {word for word, ready in zip(words, ids) if ready is None}
        if lacking:
            found = {word: older[word] for word in lacking if word in older}
            new = list(lacking.difference(found))
            found.update(zip(new, self._ids([before + word for word in new] if before else new)))
            ids = [found[word] if ready is None else ready for word, ready in zip(words, ids)]
            if len(known) + len(found) > self.most_words // 2:
                self.older[before], self.known[before] = known, {}
            self.known[before].update(found)
        return ids

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _spacing(settings: dict) -> str | None:
    """How the vocabulary treats the space before a word: joined, dropped, or None for unknown."""
    steps = settings.get("pre_tokenizer") or {}
    if steps.get("type") == "ByteLevel":
        plain = steps["use_regex"] and not steps["add_prefix_space"] and not settings["normalizer"]
        return "joined" if plain else None
    first = (steps.get("pretokenizers") or [{}])[0]
    drops_space = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
    return "dropped" if drops_space and settings["model"].get("end_of_word_suffix") else None


@functools.lru_cache(maxsize=4)
def wordwise_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer per file and Python process, so its memory outlives a task."""
    return WordwiseTokenizer(path)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
