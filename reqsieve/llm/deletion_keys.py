"""Hashed blocking keys for matching lines within a small edit distance."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqsieve.llm.arrays import (
    RangeHashes,
    enumerate_runs,
    sizes_to_offsets,
    mix_bits,
    split_words,
    utf8_bytes,
)

KEYS_PER_BATCH = 1 << 19


def is_within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


@dataclass(frozen=True)
class EditBound:
    """Edit distance threshold: two lines match if they differ by at most ``max_edits`` edits of one ``unit`` each.

    Both must have at least ``min_units`` units, since a short line is one edit away from many unrelated ones. A
    line of n units has about ``(2n)^max_edits / max_edits!`` variants.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_units: int = 8

    def __post_init__(self):
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_units
        ):
            raise ValueError(
                "the unit is 'word' or 'character', and max_edits lies from 0 to below min_units"
            )

    def holds(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of lines is within the edit distance threshold."""
        if self.unit == "word":
            left = pc.utf8_split_whitespace(left)
            right = pc.utf8_split_whitespace(right)
        pairs = zip(
            left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [
                is_within_edit_distance(list(a), list(b), self.max_edits)
                for a, b in pairs
            ],
            pa.bool_(),
        )

    def segment_keys(self, lines: pa.Array) -> pa.ListArray:
        """Return a few blocking keys per line, such that matching lines share at least one.

        By the pigeonhole principle, one of ``max_edits + 1`` segments is unedited. The first segment aligns with
        the other line's start, the last with its end, and any other shifts by at most ``max_edits`` units. The
        shorter line determines the segment width, which may be one less than the longer line's own.
        """
        hashes, offsets = self._units(lines)
        edits, length = self.max_edits, np.diff(offsets)
        max_width = length // (edits + 1)
        min_width = np.maximum(length - edits, self.min_units) // (edits + 1)
        n_widths = np.where(length >= self.min_units, max_width - min_width + 1, 0)
        line_idx, width_delta = enumerate_runs(n_widths)
        begin = offsets[line_idx]
        end = offsets[line_idx + 1]
        width = max_width[line_idx] - width_delta
        segments = [(0, begin), (edits, end - width)]
        for segment_no in range(1, edits):
            shifts = range(-edits, edits + 1)
            segments += [
                (
                    segment_no,
                    np.clip(begin + segment_no * width + shift, begin, end - width),
                )
                for shift in shifts
            ]
        keys = np.stack(
            [
                hashes(start, start + width) + segment_no
                for segment_no, start in segments
            ],
            axis=1,
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(n_widths * len(segments)), keys.ravel().view(np.int64)
        )

    def variant_keys(self, lines: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the line indices and hashed keys of all deletion variants, in batches of bounded size.

        A variant splits a line at ``max_edits`` positions and deletes at most one unit at each. Its key includes
        the positions, so lines share a key if and only if they match, and all lines with a key match pairwise.
        """
        hashes, offsets = self._units(lines)

        def generate_variants(
            line_idx: np.ndarray, start: np.ndarray, key: np.ndarray, n_splits: int
        ) -> Iterator:
            end = offsets[line_idx + 1]
            n_choices = 2 * (end - start) + 1
            if n_splits == 0:
                yield line_idx, mix_bits(key + hashes(start, end)).view(np.int64)
            elif len(line_idx) > 1 and n_choices.sum() > KEYS_PER_BATCH:
                for half in np.array_split(np.arange(len(line_idx)), 2):
                    yield from generate_variants(
                        line_idx[half], start[half], key[half], n_splits
                    )
            else:
                parent, choice = enumerate_runs(n_choices)
                split_pos = start[parent] + choice // 2
                next_key = mix_bits(key[parent] + hashes(start[parent], split_pos) + 1)
                yield from generate_variants(
                    line_idx[parent], split_pos + choice % 2, next_key, n_splits - 1
                )

        return generate_variants(
            np.arange(len(lines)),
            offsets[:-1],
            np.zeros(len(lines), np.uint64),
            self.max_edits,
        )

    def _units(self, lines: pa.Array) -> tuple[RangeHashes, np.ndarray]:
        if self.unit == "word":
            words, offsets = split_words(lines)
            return RangeHashes.of_words(words), offsets
        code_points = np.frombuffer(
            utf8_bytes(lines)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return RangeHashes(code_points), sizes_to_offsets(
            pc.utf8_length(lines).to_numpy()
        )
