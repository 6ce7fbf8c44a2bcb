"""Encode texts by the distinct pieces between their spaces.

Byte-level BPE tokenizers split a text with a pattern first and encode each match
alone. A space between two other characters that aren't white space always begins
a match, so the pieces between such spaces can be encoded apart. Most pieces
repeat, and each distinct one is encoded once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import filterfalse

import numpy as np

#: Distinct pieces that a worker remembers; those not seen for the longest time are forgotten.
REMEMBERED = 300_000
#: Longer pieces are encoded each time.
LONGEST = 256
#: New pieces that are encoded in one call.
TOGETHER = 64
BORDER = re.compile(r"(?<=\S)(?= \S)")


class PieceEncoder:
    """Encodes texts with a function that encodes a list of strings to little-endian 32-bit ids.

    ``lengths`` holds each id's number of bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], lengths: np.ndarray, remembered: int = REMEMBERED):
        self.encode, self.lengths, self.remembered = encode, lengths, remembered
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > self.remembered // 2:
            self.known, self.older = {}, self.known
        split = [text.split(" ") for text in texts]
        firsts = [pieces.pop(0) for pieces in split]
        new: set[str] = set()
        for pieces in split:
            new.update(filterfalse(self.known.__contains__, pieces))
        self._learn(new)
        out = []
        for text, pieces, first, head in zip(texts, split, firsts, self.encode(firsts), strict=True):
            found = list(map(self.known.__getitem__, pieces))
            if None in found or pieces and (not first or first[-1].isspace()):
                out.append(self._encode_by_border(text))
            else:
                out.append(head + b"".join(found))
        return out

    def _encode_by_border(self, text: str) -> bytes:
        """The ids of a text with runs of white space or very long pieces."""
        head, *rest = BORDER.split(text)
        self._learn({piece[1:] for piece in rest}.difference(self.known))
        found = [self.known.get(piece[1:]) for piece in rest]
        return b"".join([*self.encode([head]), *(
            self.encode([piece])[0] if ids is None else ids for piece, ids in zip(rest, found, strict=True))])

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces, each with the space before it; None marks those that can't stand alone."""
        again = self.older.keys() & new
        self.known.update((piece, self.older[piece]) for piece in again)
        new = new - again
        alone = [p for p in new if p and len(p) <= LONGEST and not p[0].isspace() and not p[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        groups = [alone[start: start + TOGETHER] for start in range(0, len(alone), TOGETHER)]
        # The ids of a group are cut where its pieces end.
        ids = b"".join(self.encode([" " + " ".join(group) for group in groups]))
        ends = np.cumsum([1 + len(piece.encode()) for piece in alone])
        cuts = [0, *(4 * (1 + np.searchsorted(np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]), ends))).tolist()]
        self.known.update((piece, ids[start:end]) for piece, start, end in zip(alone, cuts, cuts[1:], strict=False))
