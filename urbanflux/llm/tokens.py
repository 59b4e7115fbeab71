"""Texts cut into stretches whose token ids are remembered.

The split pattern of byte-level BPE starts a new piece at every space between two characters
that aren't white space, and pieces are encoded on their own. So a text may be cut there, and
a stretch met before need not be encoded again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space that goes on after a space: only here may a cut before a space be wrong.
_RUN = re.compile(r"\s (?:\s|\Z)")
_CUT = re.compile(r"(?<=\S)(?= \S)")
# Longer stretches are seldom met again.
_LONGEST_KEPT = 64


def stretches(text: str) -> list[str]:
    """The text cut before single spaces between words."""
    if "\0" in text or _RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class StretchEncoder:
    """Encodes texts through ``encode``, which takes stretches and returns the ids of each as
    little-endian unsigned 32-bit integers. About ``max_kept`` stretches are remembered; beyond
    that only those that occur more than once in the texts at hand."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_kept: int = 500_000):
        self._encode, self._max_kept, self._kept = encode, max_kept, {"": b""}

    def __call__(self, texts: list[str]) -> list[bytes]:
        kept = self._kept
        cut = [stretches(text) for text in texts]
        new = list({s for own in cut for s in own if s not in kept})
        kept.update(zip(new, self._encode(new)))
        found = [b"".join(map(kept.__getitem__, own)) for own in cut]
        if len(kept) > self._max_kept:
            uses = Counter(s for own in cut for s in own)
            self._kept = {"": b""} | {s: kept[s] for s, n in uses.items() if n > 1}
        else:
            for s in new:
                if len(s) > _LONGEST_KEPT:
                    del kept[s]
        return found


def in_slices(texts: pa.Array, size: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of a column in order, null as empty, in lists of about ``size`` characters or one text."""
    own, length = [], 0
    for text in (text for at in range(0, len(texts), 100) for text in texts.slice(at, 100).to_pylist()):
        own.append(text or "")
        length += len(own[-1])
        if length >= size:
            yield own
            own, length = [], 0
    if own:
        yield own
