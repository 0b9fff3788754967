"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and its Nystroem approximation."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from reqsieve.llm.arrays import enumerate_runs, dictionary_encode
from reqsieve.operators.batches import slice_batches

CODE_POINT_BITS = 21
# Each word is compared with all landmarks at once, so use small batches to keep the arrays in the CPU cache.
WORD_SLICE_BYTES = 16 << 10
# Each character starts ten subsequences, so very long words are aggregated in chunks.
LETTERS_PER_PASS = 1 << 16


def _sum_weights(
    word: np.ndarray, code: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    column, codes = dictionary_encode(code)
    entry_ids, flat_indices = dictionary_encode(word * len(codes) + column)
    return (
        *np.divmod(flat_indices.to_numpy(), len(codes)),
        np.bincount(entry_ids, weight),
        codes.to_numpy(),
    )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared three-character subsequences, weighted by ``decay`` per skipped character.

    Both word boundaries count as characters, and subsequences that span more than ``max_span`` are pruned. The
    cosine similarity is raised to the power ``degree`` to suppress weak matches between unrelated words.
    """

    decay: float = 0.8
    max_span: int = 6
    degree: int = 3

    def subsequences(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' unit vectors as sparse ``word, column, weight`` arrays, and each column's subsequence code."""
        chars = np.frombuffer(
            "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        sizes = np.array([len(word) + 2 for word in words], np.int64)
        char_to_word, positions = enumerate_runs(sizes)
        remaining, (word, column, weight, codes) = sizes[
            char_to_word
        ] - positions, np.empty((4, 0), np.int64)
        for start in range(0, len(chars), LETTERS_PER_PASS):
            entries = [(word, codes[column], weight)]
            for second, third in combinations(range(1, self.max_span), 2):
                idx = start + np.flatnonzero(
                    remaining[start : start + LETTERS_PER_PASS] > third
                )
                code = (
                    chars[idx] << CODE_POINT_BITS | chars[idx + second]
                ) << CODE_POINT_BITS | chars[idx + third]
                entries.append(
                    (
                        char_to_word[idx],
                        code,
                        np.full(len(idx), self.decay ** (third - 2)),
                    )
                )
            word, column, weight, codes = _sum_weights(
                *map(np.concatenate, zip(*entries))
            )
        return word, column, weight / np.sqrt(np.bincount(word, weight**2))[word], codes


class Landmarks:
    """Landmark words, indexed by subsequence so a word can be compared with all of them at once."""

    def __init__(
        self, words: list[str], kernel: SubsequenceKernel = SubsequenceKernel()
    ):
        self.words, self.kernel = words, kernel
        landmark, column, weight, codes = kernel.subsequences(words)
        order = np.argsort(codes[column])
        self._codes = codes[column][order]
        self._landmarks = landmark[order]
        self._weights = weight[order]

    def similarities(self, words: list[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks. Empty words have similarity 0."""
        word, column, weight, codes = self.kernel.subsequences(words)
        start, stop = (
            np.searchsorted(self._codes, codes, side) for side in ("left", "right")
        )
        entry_ids, match_offsets = enumerate_runs((stop - start)[column])
        match = start[column][entry_ids] + match_offsets
        shape = (len(words), len(self.words))
        flat_indices = word[entry_ids] * shape[1] + self._landmarks[match]
        cosines = np.bincount(
            flat_indices, weight[entry_ids] * self._weights[match], shape[0] * shape[1]
        ).reshape(shape)
        return math.prod([cosines.astype(np.float32)] * self.kernel.degree)

    def project(self, words: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Multiply the words' ``similarities`` by a vector or matrix without materializing the full kernel matrix."""
        batches = slice_batches([words], WORD_SLICE_BYTES)
        return np.concatenate(
            [
                self.similarities(batch.to_numpy(False).tolist()) @ projection
                for batch in batches
            ]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that maps ``similarities`` to feature vectors whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        return (
            eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4)) @ eigenvectors.T
        ).astype(np.float32)
