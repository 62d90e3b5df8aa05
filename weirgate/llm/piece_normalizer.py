"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SPACE = ord(" ")
_SPACE_MARK = np.frombuffer("▁".encode(), np.uint8)


def _gather(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices of ``buffer`` given by ``starts`` and ``lengths``."""
    return buffer[
        np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        + np.arange(lengths.sum())
    ]


class CharacterMap:
    """A model's compiled rewrite rules: a size header, a UTF-8 double-array trie, then NUL-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._has_leaf = (units >> 8 & 1).astype(bool)
        self._offset = units >> 10 << ((units & 1 << 9) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._ends = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length of the longest matching rule (0 if none) and its replacement offset for each start.

        The trie traversal is vectorised over all starts and advances one byte per iteration.
        """
        match_lengths = np.zeros_like(starts)
        repl_offsets = np.zeros_like(starts)
        if not len(self._label):
            return match_lengths, repl_offsets
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        while len(active):
            positions = starts[active] + depth
            byte = data.take(positions, mode="clip")
            nodes, depth = nodes ^ byte, depth + 1
            has_transition = (positions < len(data)) & (self._label[nodes] == byte)
            active = active[has_transition]
            nodes = nodes[has_transition]
            has_leaf = self._has_leaf[nodes]
            nodes = nodes ^ self._offset[nodes]
            match_lengths[active[has_leaf]], repl_offsets[active[has_leaf]] = (
                depth,
                self._value[nodes[has_leaf]],
            )
        return match_lengths, repl_offsets

    def lengths(self, repl_offsets: np.ndarray) -> np.ndarray:
        return self._ends[np.searchsorted(self._ends, repl_offsets)] - repl_offsets


@dataclass(frozen=True)
class Normalizer:
    """Text normaliser whose flags mirror the SentencePiece model settings. ``symbols`` are never rewritten."""

    rules: CharacterMap
    symbols: Sequence[bytes]
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool
    treat_whitespace_as_suffix: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8, returning the bytes and their offsets in ``text``, including a final end offset."""
        data, starts, widths = self._rewrite(text)
        offsets = np.repeat(starts, widths)
        start = 0
        end = len(text)
        if self.remove_extra_whitespaces:
            is_space = (widths == 1) & (np.append(0, data)[np.cumsum(widths)] == _SPACE)
            start = end if is_space.all() else starts[is_space.argmin()]
            data, offsets = _remove_extra_spaces(data, offsets)
        if start == end:
            return b"", np.zeros(1, np.int64)

        space = _SPACE_MARK if self.escape_whitespaces else np.array([_SPACE], np.uint8)
        if self.add_dummy_prefix and not self.treat_whitespace_as_suffix:
            data = np.insert(data, 0, _SPACE)
            offsets = np.insert(offsets, 0, start)
        if self.escape_whitespaces:
            data, offsets = _escape_spaces(data, offsets)
        while self.remove_extra_whitespaces and np.array_equal(
            data[-len(space) :], space
        ):
            data, offsets, end = (
                data[: -len(space)],
                offsets[: -len(space)],
                offsets[-len(space)],
            )
        if self.add_dummy_prefix and self.treat_whitespace_as_suffix:
            data = np.append(data, space)
            offsets = np.append(offsets, [end] * len(space))
        return data.tobytes(), np.append(offsets, end)

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the longest matching rule at each position, left to right. Unmatched characters are unchanged.

        Returns the rewritten bytes, plus each replacement's start offset in ``text`` and its output width.
        """
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        match_lengths, repl_offsets = self.rules.longest_rules(data, starts)
        for start, width in self._symbols_in(text):
            index = np.searchsorted(starts, start)
            match_lengths[index], widths[index] = 0, width
        if not match_lengths.any() and not self.symbols:
            return data, starts, widths

        ends = starts + np.where(match_lengths, match_lengths, widths)
        keep = np.ones(len(starts), bool)
        for index in np.flatnonzero(ends[:-1] > starts[1:]):
            if keep[index]:
                keep[index + 1 : np.searchsorted(starts, ends[index])] = False
        starts = starts[keep]
        widths = widths[keep]
        has_rule = match_lengths[keep] > 0
        repl_offsets = repl_offsets[keep]

        widths[has_rule] = self.rules.lengths(repl_offsets[has_rule])
        is_replaced = np.repeat(has_rule, widths)
        result = np.empty(len(is_replaced), np.uint8)
        result[is_replaced] = _gather(
            self.rules.replacements, repl_offsets[has_rule], widths[has_rule]
        )
        result[~is_replaced] = _gather(data, starts[~has_rule], widths[~has_rule])
        return result, starts, widths

    def _symbols_in(self, text: bytes) -> list[tuple[int, int]]:
        if not self.symbols:
            return []
        pattern = b"|".join(map(re.escape, sorted(self.symbols, key=len, reverse=True)))
        return [
            (match.start(), len(match[1]))
            for match in re.finditer(b"(?=(%b))" % pattern, text)
        ]


def _remove_extra_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces from each replacement that starts the text or follows a space."""
    is_space = data == _SPACE
    positions = np.arange(len(data))
    run_start = np.maximum.accumulate(np.where(is_space, 0, positions + 1))
    is_extra = is_space & (
        (run_start == 0) | (offsets != offsets.take(run_start, mode="clip"))
    )
    return data[~is_extra], offsets[~is_extra]


def _escape_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    escaped = np.frombuffer(
        data.tobytes().replace(b" ", _SPACE_MARK.tobytes()), np.uint8
    )
    return escaped, np.repeat(offsets, np.where(data == _SPACE, len(_SPACE_MARK), 1))
