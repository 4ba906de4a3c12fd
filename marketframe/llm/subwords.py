"""Exact byte-pair encoding of words, merged for whole arrays of words at once.

The vocabulary file fixes the result: text is brought to NFC and lower case
and cut at white space; letters, single digits and runs of other signs are
merged separately, lowest merge rank first, leftmost first. White space
separates words for good, so a text's ids are those of its words in order,
and each distinct word needs encoding once.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words made of these characters are cut and merged here; any other word
#: (apostrophes, combining marks, other scripts) is left to the tokenizers library.
PLAIN_WORD = re.compile(r"[a-z0-9ß-öø-ÿ!-&(-/:-@\[-`{-~]*")
PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
NO_RANK = np.int32(1 << 30)

#: Longer words are merged piece by piece, so that rows stay short.
LONGEST_ROW = 40
#: What each byte of a plain word belongs to: 0 a run of letters, 1 a digit, 2 a run of other signs.
KINDS = np.array([0 if b >= 128 or chr(b).isalpha() else 1 if chr(b).isdigit() else 2 for b in range(256)], np.uint8)


class IntTable:
    """Map from non-negative integers to integers, looked up for whole arrays at once.

    Open addressing: a key lies in one of the ``probes`` slots after its own.
    """

    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, values: np.ndarray, probes: int):
        self.keys, self.values, self.probes = keys, values, probes
        self.shift = np.uint64(64 - (len(keys) - 1).bit_length())

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> IntTable:
        size = 1 << max(10, (16 * len(keys)).bit_length())
        table = cls(np.full(size, -1, np.int64), np.zeros(size, np.int64), 0)
        keys, values = keys.astype(np.int64), values.astype(np.int64)
        slot = table._slots(keys)
        while len(keys):
            free = np.flatnonzero(table.keys[slot] < 0)
            taken, first = np.unique(slot[free], return_index=True)
            won = free[first]
            table.keys[taken], table.values[taken] = keys[won], values[won]
            left = np.ones(len(keys), bool)
            left[won] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) % size
            table.probes += 1
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.MULTIPLIER) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray, missing: int) -> np.ndarray:
        slot = self._slots(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.values[slot], missing)
        # A key lies behind taken slots only, so most searches end at their first slot.
        left = np.flatnonzero((held != keys) & (held >= 0))
        for _ in range(1, self.probes):
            if not len(left):
                break
            slot[left] = (slot[left] + 1) % len(self.keys)
            held = self.keys[slot[left]]
            hit = held == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (held >= 0)]
        return out


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Subwords:
    """A word vocabulary with end-of-word marks, read from a tokenizers file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.path = path
        vocab, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.added = {x["content"]: x["id"] for x in model["added_tokens"]}
        by_id = {i: token for token, i in [*vocab.items(), *self.added.items()]}
        self.tokens = np.array([by_id.get(i, "") for i in range(max(by_id) + 1)], dtype=object)
        letters = byte_alphabet()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[letters[b] + end] for b in range(256)], np.int32)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.ranks = IntTable.build(np.array([vocab[a] << 20 | vocab[b] for a, b in merges]), np.arange(len(merges)))

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece (a plain word or a part of one), as packed uint32.

        Runs of letters, digits and runs of signs end with tokens that no merge
        continues, so they stay apart within a piece.
        """
        out: list[bytes] = [b""] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        start = 0
        while start < len(order):
            stop = min(len(order), start + 4_000)
            while stop - start > 1 and (stop - start) * len(pieces[order[stop - 1]]) > 600_000:
                stop = start + (stop - start) // 2
            rows = order[start:stop]
            for i, ids in zip(rows, self._merge_block([pieces[i] for i in rows]), strict=True):
                out[i] = ids
            start = stop
        return out

    def _merge_block(self, pieces: list[bytes]) -> list[bytes]:
        size = np.array([len(p) for p in pieces])
        width = int(size.max())
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(len(pieces), width)
        live = np.arange(len(pieces))
        kind = KINDS[raw]
        ends = np.ones(raw.shape, bool)
        ends[:, :-1] = (kind[:, :-1] != kind[:, 1:]) | (kind[:, :-1] == 1)
        ends[live, size - 1] = True
        ids = np.where(ends, self.last[raw], self.inner[raw])
        ids[np.arange(width)[None, :] >= size[:, None]] = -1
        rank = np.full(ids.shape, NO_RANK)
        row, at = np.nonzero(~ends[:, :-1])
        rank[row, at] = self._rank(ids[row, at], ids[row, at + 1])
        done = np.full(ids.shape, -1, np.int32)
        while len(live):
            at = rank.argmin(axis=1)
            row = np.arange(len(live))
            least = rank[row, at]
            ended = least == NO_RANK
            if ended.any():
                done[live[ended], : ids.shape[1]] = ids[ended]
                go = ~ended
                live, ids, rank, at, least = live[go], ids[go], rank[go], at[go], least[go]
                if not len(live):
                    break
                row = np.arange(len(live))
            ids[row, at] = self.merged[least]
            # Every row loses the right part of its merged pair; then the two new neighbourhoods are ranked.
            kept = np.ones(ids.shape, bool)
            kept[row, at + 1] = False
            ids, rank = ids[kept].reshape(len(live), -1), rank[kept].reshape(len(live), -1)
            rank[row, at] = NO_RANK
            inner = at < ids.shape[1] - 1
            r, a = row[inner], at[inner]
            rank[r, a] = self._rank(ids[r, a], ids[r, a + 1])
            before = at > 0
            r, a = row[before], at[before]
            rank[r, a - 1] = self._rank(ids[r, a - 1], ids[r, a])
        length = (done >= 0).sum(axis=1)
        packed = done[done >= 0].astype("<u4").tobytes()
        stops = np.cumsum(length) * 4
        return [packed[e - 4 * n : e] for e, n in zip(stops.tolist(), length.tolist(), strict=True)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.ranks.get(np.where(right >= 0, left.astype(np.int64) << 20 | right, 0), NO_RANK)
        return np.where(right >= 0, found, NO_RANK)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word (a text without spaces and line feeds)."""
        out = [b""] * len(words)
        plain, long, odd = [], [], []
        for i, word in enumerate(words):
            if not PLAIN_WORD.fullmatch(word) or "<|" in word:
                odd.append(i)
            elif len(word) > LONGEST_ROW:
                long.append(i)
            elif word:
                plain.append(i)
        for i, ids in zip(plain, self.merge([words[i].encode() for i in plain]), strict=True):
            out[i] = ids
        cut = [PIECES.findall(words[i]) for i in long]
        pieces = list(set().union(*cut))
        by_piece = dict(zip(pieces, self.merge([p.encode() for p in pieces]), strict=True))
        for i, found in zip(long, cut, strict=True):
            out[i] = b"".join(map(by_piece.__getitem__, found))
        if odd:
            for i, found in zip(odd, self.library.encode_batch([words[i] for i in odd], add_special_tokens=False), strict=True):
                out[i] = np.array(found.ids, "<u4").tobytes()
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings with a space between them, as the vocabulary file has no decoder."""
        return " ".join(self.tokens[ids].tolist())


def spaced(text: str) -> str:
    """The text in lower case with a single kind of separator; texts with a capital sigma,
    whose small form depends on its place, keep their case and are lowered by the library."""
    return (text if "Σ" in text else text.lower()).replace("\n", " ")


def words_of(text: str) -> list[str]:
    return spaced(text).split(" ")


class TextEncoder:
    """Encodes texts word by word and remembers words; ``encode_new`` encodes those not yet seen.

    ``most_words`` bounds the memory only: a full memory goes on with the words of the texts at hand.
    """

    def __init__(self, encode_new, most_words: int = 400_000):
        self.encode_new, self.most_words, self.known = encode_new, most_words, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        lines = [spaced(t) for t in texts]
        # Arrow cuts and numbers the words, so only distinct ones become Python strings.
        words = pc.split_pattern(pa.array([" ".join(lines)], pa.large_string()), " ").flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self.encode_new(new), strict=True))
        ids = list(map(self.known.__getitem__, distinct))
        if len(self.known) > self.most_words:
            self.known = dict(zip(distinct, ids, strict=True))
        # The ids of all words in their order lie in one buffer, which is cut where texts end.
        placed = pa.array(ids, pa.large_binary()).take(words.indices)
        packed = placed.buffers()[2]
        ends = np.frombuffer(placed.buffers()[1], np.int64)[np.cumsum([0] + [line.count(" ") + 1 for line in lines])].tolist()
        return [packed[start:end].to_pybytes() for start, end in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=2)
def subwords(path: str) -> Subwords:
    """The vocabulary at ``path``, read once in each process."""
    return Subwords(path)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(subwords(path).encode_words)
