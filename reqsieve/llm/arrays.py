"""NumPy helpers for Arrow batches of text stored contiguously in flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Any odd number has an inverse modulo 2^64; this one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is much faster than NumPy's hash table."""
    sorted_values = np.sort(values)
    return sorted_values[
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    ]


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a dense index for each value and the dictionary of distinct values in index order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's byte offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and each text's word offset.

    A blank text produces one empty word.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    return words.flatten(), sizes_to_offsets(words.value_lengths().to_numpy())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RangeHashes:
    """Polynomial rolling hash modulo 2^64 that hashes any range of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(symbols), HASH_BASE, np.uint64)) * symbols,
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(symbols) + 1, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return a position-independent content hash for each ``[start, stop)`` range."""
        polynomial = (self._sums[stop] - self._sums[start]) * self._unshift[start]
        return mix_bits(polynomial * HASH_BASE + (stop - start).astype(np.uint64))

    @classmethod
    def of_words(cls, words: pa.Array) -> "RangeHashes":
        """Build range hashes that treat each word as one symbol."""
        data, offsets = utf8_bytes(words)
        return cls(cls(data)(offsets[:-1], offsets[1:]))
