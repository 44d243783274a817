"""A lexicon of words and their token ids as a minimal acyclic transducer.

Words that end alike share the states of their endings.  Each arc carries the
number of words that sort before those behind it; along a word's path these
add up to the word's rank, which names its ids.  All parts are arrays of one file, which
readers map into memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_HEAD = 6


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> np.ndarray:
    """Compile words with their ids; returns the file's content as unsigned 32-bit integers."""
    words = sorted(w for w in entries if w)
    arcs: list[dict[int, int]] = [{}]
    final = [False]
    register: dict[tuple, int] = {}
    path = [0]

    def freeze(depth: int) -> None:
        """Replace the states of the last word below ``depth`` by equal ones that are known."""
        for at in range(len(path) - 1, depth, -1):
            state = path.pop()
            key = (final[state], tuple(arcs[state].items()))
            arcs[path[-1]][last[at - 1]] = register.setdefault(key, state)

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        freeze(shared)
        for byte in word[shared:]:
            arcs.append({})
            final.append(False)
            arcs[path[-1]][byte] = len(arcs) - 1
            path.append(len(arcs) - 1)
        final[path[-1]] = True
        last = word
    freeze(0)

    order, number = [0], {0: 0}
    for state in order:
        for target in arcs[state].values():
            if target not in number:
                number[target] = len(order)
                order.append(target)
    behind: dict[int, int] = {}

    def words_behind(state: int) -> int:
        todo = [state]
        while todo:
            here = todo[-1]
            missing = [t for t in arcs[here].values() if t not in behind]
            if missing:
                todo += missing
            else:
                behind[here] = final[here] + sum(behind[t] for t in arcs[here].values())
                todo.pop()
        return behind[state]

    words_behind(0)
    keys, targets, skips = [], [], []
    for state in order:
        before = int(final[state])
        for byte, target in sorted(arcs[state].items()):
            keys.append(number[state] << 8 | byte)
            targets.append(number[target] << 1 | final[target])
            skips.append(before)
            before += behind[target]
    ids = [np.asarray(entries[w], np.uint32) for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [np.asarray(keys), np.asarray(targets), np.asarray(skips), starts, np.concatenate([*ids, np.empty(0)])]
    longest = max(map(len, words), default=0)
    return np.concatenate([[longest], [len(p) for p in parts], *parts]).astype("<u4")


class Lexicon:
    """Reads a compiled lexicon from memory or a mapped file."""

    def __init__(self, content: np.ndarray):
        ends = _HEAD + np.cumsum(content[1:_HEAD], dtype=np.int64)
        self._longest = int(content[0])
        self._keys, self._targets, self._skips, self._starts, self._ids = np.split(content[_HEAD:], ends[:-1] - _HEAD)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, "<u4", "r"))

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The rank of each word, or -1 where the lexicon lacks it.  All words walk together, a byte a step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, text = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words), np.uint8)
        found, rank = np.full(len(words), -1), np.zeros(len(words), np.int64)
        state = np.zeros(len(words), np.uint32)
        alive = np.flatnonzero((lengths > 0) & (lengths <= self._longest))
        for step in range(self._longest if len(self._keys) else 0):
            key = (state[alive] >> 1 << 8) | text[starts[alive] + step]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            there = self._keys[arc] == key
            alive, arc = alive[there], arc[there]
            state[alive] = self._targets[arc]
            rank[alive] += self._skips[arc]
            ended = lengths[alive] == step + 1
            whole = alive[ended & (state[alive] & 1 == 1)]
            found[whole] = rank[whole]
            alive = alive[~ended]
            if not len(alive):
                break
        return found

    def ids(self, rank: int) -> bytes:
        """The ids of the word with this rank, little-endian."""
        return self._ids[self._starts[rank]: self._starts[rank + 1]].tobytes()
