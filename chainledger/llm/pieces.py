"""Token ids of texts, put together from those of their pieces.

A byte-level tokenizer never joins a character with white space after it. So a text can be cut
before each run of white space, and each distinct piece needs encoding once only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: Pieces remembered before starting afresh.
MEMO_PIECES = 700_000
# Unicode's white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Matches pieces that begin with white space and end without: texts made of these are cut into the same pieces.
JOINABLE = re.compile(f"[{_SPACE}]+[^{_SPACE}]")


class PieceIds:
    """Encodes texts with `encode`, which takes new pieces and gives the ids of each."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode, self._known = encode, {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, 32 bits each. The new pieces of all texts are encoded together."""
        cut = [_PIECE.findall(t) for t in texts]
        if len(self._known) > MEMO_PIECES:
            self._known = {}
        known = self._known
        if new := [p for p in set().union(*cut) if p not in known]:
            known.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self._encode(new))))
        return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4") for pieces in cut]
