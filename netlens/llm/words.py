"""Cutting texts into pieces that a byte-level BPE encodes independently.

The split pattern of these tokenizers never joins a word to the white space
that follows it, nor letters to a punctuation mark or digit after them. A text
can therefore be cut there, and the pieces' ids put together are those of the
whole text. Pieces repeat, so most of them are encoded once and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: White space in the split pattern (the Unicode property of that name).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters; words in other scripts are cut at white space only.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A word that is a single token before merging.
PLAIN = re.compile(rf" ?[{_LETTERS}]+")
#: A plain word, a line break before one, or whatever reaches to the next white space.
_PIECE = re.compile(rf" ?[{_LETTERS}]+(?=[{SPACE}!-@\[-`{{-~]|\Z)|\n(?=[{_LETTERS}])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Texts cut up at once, in characters.
BLOCK = 1 << 20
#: Characters of the longest pieces that are remembered; longer ones hardly repeat.
LONGEST = 32


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cut(text: str) -> list[str]:
    """The text cut where no token can reach across; joined the pieces are the text."""
    return _PIECE.findall(text)


class Memo:
    """Encodes texts piece by piece with ``encode``, which maps pieces to packed ids.

    Known pieces are looked up. Long ones are forgotten at once and all others
    when there are ``limit`` of them, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 200_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def _block(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        out = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        for piece in new:
            if len(piece) > LONGEST:
                del self.known[piece]
        return out

    def texts(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """The packed ids of each text, in order; a null text has none."""
        block, size = [], 0
        for text in texts:
            block.append(cut(text) if text else [])
            size += len(text or "")
            if size >= BLOCK:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)
