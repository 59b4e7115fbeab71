"""Token ids of whole texts, looked up word by word in tables that grow as texts are read.

The split pattern of byte-level BPE starts a new piece at every space that stands before or after
a character that isn't white space, and pieces are encoded on their own. So a text may be cut
there, each different word of many texts is looked up once, and only words never met before go
to the tokenizer.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from urbanflux.llm.tokens import SPLIT_PATTERN

# A space with white space on both sides, or before it and the text's end behind: texts with one
# may not be cut at every space.
_SPACE = r"[\pZ\x09-\x0D\x1C-\x1F\x{85}]"
_UNCUT = rf"{_SPACE} (?:{_SPACE}|\z)"
# Shows whether a tokenizer works as this module takes it to.
_SAMPLES = ["It's 2 o'clock, \n\tDr. Zoë's ÉTÉ: 日本語 <|endoftext|> naïve-test_1234!? ", "two  spaces   three ", "", " "]


class Tokens:
    """The ids of several texts in one array; those of text ``i`` are ``ids[ends[i]:ends[i + 1]]``."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        self.ids, self.ends = ids, ends

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i]:self.ends[i + 1]]

    def ended_by(self, end_id: int) -> Tokens:
        """The same texts, each with one more id behind it."""
        return Tokens(np.insert(self.ids, self.ends[1:], np.uint32(end_id)), self.ends + np.arange(len(self.ends)))


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in such a vocabulary: printable ones stand for
    themselves, the others for the code points from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts by a byte-level BPE tokenizer, remembering about ``max_kept`` words.

    Beyond that, only words that occur more than once in the texts at hand stay.
    """

    def __init__(self, tokenizer: Tokenizer, max_kept: int = 500_000):
        self._tokenizer, self._model, self._max_kept = tokenizer, tokenizer.model, max_kept
        self._pattern, self._letters = regex.compile(SPLIT_PATTERN), byte_letters()
        self._space = self._letters[ord(" ")]
        self._pieces: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        """Start empty tables: words, where the ids of each begin in one array, and how many they are."""
        self._words = pa.array([], pa.string())
        self._ids, self._starts, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece as unsigned 32-bit integers, by the tokenizer's model alone: for short
        strings the library spends most of its time around the model, on offsets and the like."""
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) >= self._max_kept:
                self._pieces.clear()
            letters = (piece.replace(" ", self._space) if piece.isascii() and piece.isprintable()
                       else piece.encode().decode("latin-1").translate(self._letters))
            found = [token.id for token in self._model.tokenize(letters)]
            ids = self._pieces[piece] = struct.pack(f"={len(found)}I", *found)
        return ids

    def _word(self, word: str, before: str = " ") -> bytes:
        """The ids of a word with what stands before it; most are letters with one mark behind them."""
        if word.isalpha():
            return self._piece(before + word)
        if word[:-1].isalpha() and word[-1] in string.punctuation:
            return self._piece(before + word[:-1]) + self._piece(word[-1])
        return b"".join(map(self._piece, self._pattern.findall(before + word)))

    def _learn(self, found: list[bytes]) -> None:
        """Add the ids of new words behind the others."""
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(counts) - counts])
        self._counts = np.concatenate([self._counts, counts])
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(found), np.uint32)])

    def __call__(self, texts: pa.Array) -> Tokens:
        """The ids of each text of a column of strings without nulls."""
        uncut = pc.match_substring_regex(texts, _UNCUT).to_numpy(zero_copy_only=False)
        if uncut.any():
            return self._with_uncut(texts, uncut)
        cut = pc.split_pattern(texts, " ")
        words = cut.flatten().dictionary_encode()
        codes, ends = words.indices.to_numpy(), cut.offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        known = pc.index_in(words.dictionary, self._words)
        new = words.dictionary.filter(known.is_null())
        at = known.fill_null(0).to_numpy().copy()
        at[known.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(self._words), len(self._words) + len(new))
        self._learn([self._word(word) for word in new.to_numpy(zero_copy_only=False)])
        self._words = pa.concat_arrays([self._words, new])
        # The first word of a text has no space before it; its ids go behind those of the known words.
        rows = at[codes]
        firsts = words.dictionary.take(pa.array(codes[ends[:-1]])).to_pylist()
        n_kept, n_ids = len(self._words), len(self._ids)
        self._learn([self._word(word, "") for word in firsts])
        rows[ends[:-1]] = np.arange(n_kept, n_kept + len(firsts))
        counts = self._counts[rows]
        behind = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.arange(behind[-1]) + np.repeat(self._starts[rows] - behind[:-1], counts)]
        self._ids, self._starts, self._counts = self._ids[:n_ids], self._starts[:n_kept], self._counts[:n_kept]
        if n_kept > self._max_kept:
            often = pa.array(np.bincount(codes, minlength=len(at)) > 1)
            self._keep(words.dictionary.filter(often), at[often.to_numpy(zero_copy_only=False)])
        return Tokens(ids, behind[ends])

    def _keep(self, words: pa.Array, rows: np.ndarray) -> None:
        """Forget all words but these."""
        starts = self._starts[rows]
        found = [self._ids[a:b].tobytes() for a, b in zip(starts.tolist(), (starts + self._counts[rows]).tolist())]
        self._forget()
        self._learn(found)
        self._words = words

    def _with_uncut(self, texts: pa.Array, uncut: np.ndarray) -> Tokens:
        """Encode texts that can't be cut at every space piece by piece, and the others as usual."""
        others = self(texts.filter(pa.array(~uncut)))
        found, rest = [], iter(range(len(others)))
        for text, own in zip(texts, uncut.tolist()):
            found.append(np.frombuffer(b"".join(map(self._piece, self._pattern.findall(text.as_py()))), np.uint32)
                         if own else others[next(rest)])
        return Tokens(np.concatenate(found), np.concatenate([[0], np.cumsum([len(ids) for ids in found])]))


def text_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[pa.Array]:
    """The texts of a column in order, null as empty, in parts of about ``size`` bytes or one text.

    Encoding takes many times the size of a part in memory, in every task at once.
    """
    texts = texts.cast(pa.string()).fill_null("")
    behind = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = behind[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(behind, before + size, "right")))
        yield texts.slice(start, end - start)
        start = end


_encoders: dict[str, TextEncoder] = {}


def file_encoder(path: str) -> TextEncoder:
    """The encoder of a byte-level BPE tokenizer file; one is kept in each Python process."""
    if path not in _encoders:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        encoder = TextEncoder(tokenizer)
        found = encoder(pa.array(_SAMPLES))
        if any(found[i].tolist() != tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(_SAMPLES)):
            raise ValueError(f"{path} isn't a byte-level BPE tokenizer with the usual split pattern")
        _encoders[path] = encoder
    return _encoders[path]
