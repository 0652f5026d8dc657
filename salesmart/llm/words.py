"""Find and hash the words of many texts at once, with array code inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The golden-ratio increment and the two finalising multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare, and are hashed one by one.
_SHORT_WORD_BYTES = 32


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """A ``bytes.translate`` table that turns separators into spaces, and A-Z into a-z if asked."""
    every_byte = bytes(range(256))
    spaced = every_byte.translate(bytes.maketrans(separators, b" " * len(separators)))
    return spaced.lower() if lower else spaced


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit affects every other."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The 64-bit number that starts at each byte but the last seven."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class TokenizedTexts:
    """The words of some texts, numbered through. Text t has words ``first[t]:first[t + 1]``."""

    def __init__(self, texts: Sequence[bytes], rule: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(rule)
        inside = np.frombuffer(self.data, np.uint8) != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self._text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        heads = view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _SHORT_WORD_BYTES, 8):
            left = lengths[longer] - done
            piece = (
                view[self.starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ piece)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of at least ``size`` bytes, eight at most, and a hash of those first bytes."""
        long_enough = np.flatnonzero(self.ends - self.starts >= size)
        heads = (
            sliding_uint64_view(self.data)[self.starts[long_enough]]
            & _LOW_BYTE_MASKS[size]
        )
        return long_enough, mix64(heads)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and a 64-bit hash of every ``width`` consecutive words of one text."""
        count = max(len(self.starts) - width + 1, 0)
        sums = np.zeros(count, np.uint64)
        for shift in range(width):
            sums *= GOLDEN_RATIO_64
            sums += self.hashes[shift : shift + count]
        firsts = np.flatnonzero(self.text_of[:count] == self.text_of[width - 1 :])
        return firsts, mix64(sums[firsts])

    def phrase(self, first: int, width: int) -> bytes:
        """Consecutive words, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[first] : self.ends[first + width - 1]].split()
        )

    def byte_spans(
        self, text: int, spans: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Spans of one text's words as spans of its bytes, each reaching up to the next word."""
        starts = self.starts[self.first[text] : self.first[text + 1]]
        borders = (
            np.append(starts, self._text_starts[text + 1] - 1) - self._text_starts[text]
        )
        return [(int(borders[start]), int(borders[end])) for start, end in spans]


class HashIndex:
    """Sorted 64-bit hashes behind a table of their leading bits, which turns most probes away."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        bits = min(len(sorted_hashes).bit_length() + 5, 25)
        self._shift = 64 - bits
        self._occupied = np.zeros(2**bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which probes are present, and the first place of each among the hashes."""
        likely = np.flatnonzero(self._occupied[(probes >> self._shift).view(np.int64)])
        places = np.searchsorted(self.hashes, probes[likely]).clip(
            max=len(self.hashes) - 1
        )
        present = self.hashes[places] == probes[likely]
        return likely[present], places[present]
