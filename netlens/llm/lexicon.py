"""A minimal acyclic transducer from words to token ids, in one flat file.

Words that end alike share their states. Every transition carries how many
words sort before those it leads to; summed along a word they give its number,
which finds its ids. The file is memory-mapped, so processes on one machine
share a single copy.
"""

from __future__ import annotations

import mmap
import struct

import numpy as np

HEADER = struct.Struct("<4I")


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file for ``entries``: non-empty words with their ids."""
    states: dict[tuple, int] = {}  # (final, transitions) of each state that is complete
    path: list[list] = [[False, []]]  # states of the current word, from the root

    def close(length: int) -> None:
        while len(path) > length + 1:
            final, steps = path.pop()
            path[-1][1][-1][1] = states.setdefault((final, tuple(map(tuple, steps))), len(states))

    last = b""
    words = sorted(entries)
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append([byte, None])
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states[(path[0][0], tuple(map(tuple, path[0][1])), "root")] = len(states)

    steps_at, targets, skips, final, below = [], [], [], bytearray(), []
    for state, (ends, steps, *_) in enumerate(states):  # targets come before the states that lead to them
        seen = int(ends)
        for byte, target in steps:
            steps_at.append(state << 8 | byte)
            targets.append(target)
            skips.append(seen)
            seen += below[target]
        below.append(seen)
        final.append(ends)
    at, ids = [0], []
    for word in words:
        ids += entries[word]
        at.append(len(ids))
    numbers = [*steps_at, *targets, *skips, *at, *ids]
    return HEADER.pack(len(final), len(targets), len(words), len(ids)) + struct.pack(f"<{len(numbers)}I", *numbers) + bytes(final)


class Lexicon:
    """Lookups in a compiled file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, steps, words, ids = HEADER.unpack_from(data)
        at, parts = HEADER.size, []
        for n in (steps, steps, steps, words + 1, ids):
            parts.append(np.frombuffer(data, "<u4", n, at))
            at += 4 * n
        self.steps, self.targets, self.skips, self.at, self.ids = parts
        self.final, self.root = np.frombuffer(data, np.bool_, states, at), states - 1

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The numbers of many words, -1 for those that aren't in the lexicon.

        ``data`` holds their bytes, word i from ``starts[i]`` to ``ends[i]``. All
        words take a step at a time together. The ids of word number n are
        ``ids[at[n]:at[n + 1]]``.
        """
        out = np.full(len(starts), -1, np.int64)
        word, state, number, place = np.arange(len(starts)), np.full(len(starts), self.root), np.zeros(len(starts), np.int64), starts
        while len(word):
            done = place == ends[word]
            ends_here = done & self.final[state]
            out[word[ends_here]] = number[ends_here]
            word, state, number, place = (a[~done] for a in (word, state, number, place))
            step = state << 8 | data[place]
            found = np.searchsorted(self.steps, step.astype(np.uint32))
            known = found < len(self.steps)
            known[known] = self.steps[found[known]] == step[known]
            found, word, place = found[known], word[known], place[known] + 1
            number, state = number[known] + self.skips[found], self.targets[found].astype(np.int64)
        return out
