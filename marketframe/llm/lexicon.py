"""A word lexicon as a minimal acyclic automaton whose paths number the words.

Words that share endings share states. Every transition carries how many
words sort before it, so the sum along a word's path is the word's place in
sorted order, and that place finds its token ids. The whole lexicon is one
file of plain arrays, which tasks map into memory instead of loading it.
"""

from __future__ import annotations

import json

import numpy as np

from marketframe.llm.subwords import IntTable

MISSING = -1


def minimal_automaton(words: list[bytes]) -> tuple[list[tuple[int, int, int, int]], set[int], int]:
    """Transitions (state, byte, target, words before it), final states and the
    start state of the smallest automaton for sorted, distinct words."""
    known: dict[tuple, int] = {}
    edges_of: list[tuple] = []
    counts: list[int] = []

    def frozen(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in known:
            known[key] = len(edges_of)
            edges_of.append(key)
            counts.append(final + sum(counts[target] for _, target in edges))
        return known[key]

    # The states along the last word, which can still grow: [final, transitions].
    path: list[list] = [[False, []]]
    before = b""

    def freeze_below(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((before[len(path) - 1], frozen(final, edges)))

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(before, word, strict=False)) if a != b), min(len(before), len(word)))
        freeze_below(common)
        path.extend([False, []] for _ in word[common:])
        path[-1][0] = True
        before = word
    freeze_below(0)
    start = frozen(*path[0])
    transitions, finals = [], set()
    for state, (final, edges) in enumerate(edges_of):
        skipped = int(final)
        if final:
            finals.add(state)
        for byte, target in edges:
            transitions.append((state, byte, target, skipped))
            skipped += counts[target]
    return transitions, finals, start


def compiled(entries: dict[str, bytes]) -> bytes:
    """The lexicon file for ``entries`` (word to packed 32-bit token ids)."""
    order = sorted((word.encode(), ids) for word, ids in entries.items())
    transitions, finals, start = minimal_automaton([word for word, _ in order])
    state, byte, target, skipped = np.array(transitions, np.int64).reshape(-1, 4).T
    table = IntTable.build(state << 8 | byte, target << 32 | skipped)
    final = np.zeros(int(max([start, *finals, *target.tolist()])) + 1, np.int64)
    final[list(finals)] = 1
    arrays = {"keys": table.keys, "values": table.values, "final": final, "ends": np.cumsum([0, *(len(ids) for _, ids in order)]).astype(np.int64), "ids": np.frombuffer(b"".join(ids for _, ids in order), np.uint8)}
    head, at = {"probes": table.probes, "start": start}, 4096
    for name, array in arrays.items():
        head[name] = [at, len(array), array.dtype.str]
        at += -(-array.nbytes // 64) * 64
    out = bytearray(at)
    out[: len(text)] = (text := json.dumps(head).encode())
    for name, array in arrays.items():
        out[head[name][0] : head[name][0] + array.nbytes] = array.tobytes()
    return bytes(out)


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            head = json.loads(file.read(4096).rstrip(b"\0"))
        arrays = {name: np.memmap(path, kind, "r", at, (n,)) if n else np.zeros(0, kind) for name, (at, n, kind) in ((k, v) for k, v in head.items() if isinstance(v, list))}
        self.table, self.start = IntTable(arrays["keys"], arrays["values"], head["probes"]), head["start"]
        self.final, self.ends, self.ids = arrays["final"], arrays["ends"], arrays["ids"]

    def places(self, words: list[bytes], longest: int = 64) -> np.ndarray:
        """Place of each word in the lexicon, or ``MISSING``. Words over ``longest`` bytes are never in it."""
        place = np.full(len(words), MISSING, np.int64)
        rows = np.array([i for i, w in enumerate(words) if len(w) <= longest], np.int64)
        if not len(rows):
            return place
        size = np.array([len(words[i]) for i in rows])
        width = max(1, int(size.max()))
        raw = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(len(rows), width).astype(np.int64)
        state, skipped, live = np.full(len(rows), self.start), np.zeros(len(rows), np.int64), np.arange(len(rows))
        for column in range(width + 1):
            ended = size[live] == column
            done = live[ended]
            place[rows[done]] = np.where(self.final[state[done]] == 1, skipped[done], MISSING)
            live = live[~ended]
            if not len(live):
                break
            step = self.table.get(state[live] << 8 | raw[live, column], MISSING)
            live, step = live[step != MISSING], step[step != MISSING]
            state[live], skipped[live] = step >> 32, skipped[live] + (step & 0xFFFFFFFF)
        return place

    def encode(self, words: list[str]) -> list[bytes | None]:
        """Packed token ids of each word, None for words that aren't in the lexicon."""
        places = self.places([w.encode() for w in words])
        starts, stops = self.ends[places].tolist(), self.ends[np.minimum(places + 1, len(self.ends) - 1)].tolist()
        data = self.ids
        return [None if p == MISSING else data[a:b].tobytes() for p, a, b in zip(places.tolist(), starts, stops, strict=True)]
