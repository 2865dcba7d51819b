"""Encoding whole texts by way of their space-separated pieces, most of which have been seen before."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress
from operator import not_

from fleetlens.llm.words import batches

# A space before a character that is white space to no library: tokenizers always start a new word there.
_CUT = re.compile(" (?=[!-~¡-ᙿ、-퟿])")
_OTHER_SPACE = re.compile(" (?![!-~¡-ᙿ、-퟿])")

CACHED_PIECES = 300_000


class PieceCache:
    """Packed token ids of texts, from an encoder of short pieces.

    ``encode`` gets pieces and returns packed ids for each. A text may be cut before a space and a visible character
    without changing its tokens, as byte-level tokenizers split words there anyway. The cache is bounded: of pieces
    beyond ``most`` those not met lately are forgotten, which costs time but never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHED_PIECES) -> None:
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        for start, end in batches([len(t or "") for t in texts], 1_000_000):
            # The first piece of a text has no space before it; all others do, which isn't kept.
            split = [(_CUT.split(t) if _OTHER_SPACE.search(t) else t.split(" ")) if t else [""] for t in texts[start:end]]
            firsts = self.encode([pieces[0] for pieces in split])
            if len(self.known) > self.most:
                self.known, self._older = {}, self.known
            known, older = self.known, self._older
            found = [[*map(known.get, pieces)] for pieces in split]
            gaps = [[*compress(range(len(ids)), map(not_, ids))] for ids in found]
            missing = {pieces[i]: older.get(pieces[i]) for pieces, places in zip(split, gaps, strict=True) for i in places}
            new = [piece for piece, ids in missing.items() if ids is None]
            missing.update(zip(new, self.encode([" " + piece for piece in new]), strict=True))
            known.update(missing)
            for first, pieces, ids, places in zip(firsts, split, found, gaps, strict=True):
                for i in places:
                    ids[i] = known[pieces[i]]
                ids[0] = first
                yield b"".join(ids)
