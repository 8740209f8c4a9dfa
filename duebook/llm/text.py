"""Vectorized tokenization and hashing for a batch of texts stored as one array of code points."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import SliceHashes, mix_hash, lengths_to_offsets, concat_ranges

# Beyond its first four planes, Unicode has only tags and private-use characters.
ASSIGNED_CODE_POINTS = 0x40000


class CharKind(IntEnum):
    """Character class. Values >= DIGIT are word characters, and values >= UPPER are letters."""

    SPACE = 0
    PUNCTUATION = 1
    SYMBOL = 2
    DIGIT = 3
    MARK = 4
    UPPER = 5
    LETTER = 6


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch in order, each with its row index, start and end offsets in the batch, and hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_row: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each `width`-token shingle. A shorter or empty row is a single shingle."""
        offsets = lengths_to_offsets(self.per_row)
        counts = np.maximum(self.per_row - width + 1, 1)
        rows = np.arange(len(counts)).repeat(counts)
        starts = concat_ranges(offsets[:-1], counts)
        return rows, mix_hash(
            SliceHashes(self.hashes).between(
                starts, np.minimum(starts + width, offsets[1:][rows])
            )
        )


class TextBatch:
    """Concatenated texts, each terminated by a newline so that no token spans two texts."""

    def __init__(self, texts: Sequence[str], fold_case: bool = True):
        lines = [(text.lower() if fold_case else text) + "\n" for text in texts]
        self.size = len(lines)
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, lines), np.int64, len(lines))
        )
        self.points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        self.kinds = _build_char_kind_table().take(self.points)
        self.slices = SliceHashes(self.points)

    def words(self) -> Tokens:
        """Tokenize into runs of letters, digits and combining marks."""
        return self.tokens(self.kinds >= CharKind.DIGIT)

    def spaced_words(self) -> Tokens:
        """Tokenize on whitespace, keeping punctuation in the tokens."""
        return self.tokens(self.kinds != CharKind.SPACE)

    def tokens(self, mask: np.ndarray) -> Tokens:
        """Return one token per maximal run of characters where `mask` is true."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        tokens_per_row = np.diff(np.searchsorted(starts, self.offsets))
        rows = np.arange(self.size).repeat(tokens_per_row)
        return Tokens(
            rows,
            starts,
            ends,
            mix_hash(self.slices.between(starts, ends)),
            tokens_per_row,
        )


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode an Arrow column to strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


@cache
def _build_char_kind_table() -> np.ndarray:
    kind_by_prefix = {
        "P": CharKind.PUNCTUATION,
        "N": CharKind.DIGIT,
        "M": CharKind.MARK,
        "L": CharKind.LETTER,
    }
    characters = np.arange(ASSIGNED_CODE_POINTS, dtype=np.uint32).view("U1")
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(ASSIGNED_CODE_POINTS))))
    )
    kinds = np.full(sys.maxunicode + 1, CharKind.SYMBOL, np.uint8)
    for prefix, kind in kind_by_prefix.items():
        kinds[np.flatnonzero(np.strings.startswith(categories, prefix))] = kind
    kinds[np.flatnonzero(categories == "Lu")] = CharKind.UPPER
    kinds[np.flatnonzero(np.strings.isspace(characters))] = CharKind.SPACE
    return kinds
