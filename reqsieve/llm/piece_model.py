"""A SentencePiece BPE model, and the prefix table that encodes words with it.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*:
applying BPE merges to their characters reproduces those two pieces. Every prefix of a word has a unique encoding
and so a unique last piece: the one that ends there and is compatible with the last piece of the preceding prefix.
The table stores that piece for every prefix, and backtracking through it gives the word's ids.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece's whitespace marker. It is replaced with a literal space when pieces are loaded.
SPACE_MARK = "▁"
PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary: piece ``ids``, merge ``scores``, and the bytes that each id decodes to (``surfaces``).

    ``matches`` is a string-matching automaton. Its states are the prefixes of all pieces, and each maps to
    the multi-character pieces that are suffixes of it, longest first.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    matches: dict[str, tuple[str, ...]]
    byte_ids: dict[int, int]
    surfaces: list[bytes]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether BPE merges (highest score, then leftmost) reproduce these pieces. ``left`` may be empty."""
        symbols, n_left = list(left + right), len(left)
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            if merge_index == n_left - 1:
                return False
            n_left -= merge_index < n_left
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    unsupported = {
        "another type than BPE": trainer.model_type != TrainerSpec.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "no dummy prefix": not normalizer.add_dummy_prefix,
        "normalisation": bool(normalizer.precompiled_charsmap)
        or normalizer.remove_extra_whitespaces,
        "pieces that span words": any(
            SPACE_MARK in entry.piece.lstrip(SPACE_MARK) for entry in model.pieces
        ),
        "user-defined or unused pieces": any(
            e.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for e in model.pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"unsupported SentencePiece model: it has {', '.join(found)}")


def read_model_file(path: str) -> bytes:
    """Return the contents of a ``.model`` file, raising ``ValueError`` if it doesn't support word-by-word encoding."""
    serialized = Path(path).read_bytes()
    _check_supported(ModelProto.FromString(serialized))
    return serialized


def read_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file, which only needs to be accessible from the submitting process."""
    model = ModelProto.FromString(read_model_file(path))
    piece_types = ModelProto.SentencePiece
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                model.trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    states = {piece[:end] for piece in ids for end in range(len(piece) + 1)}
    matches = {
        s: tuple(s[start:] for start in range(len(s) - 1) if s[start:] in ids)
        for s in states
    }
    return PieceModel(ids, scores, matches, byte_ids, surfaces)


class PrefixTable:
    """Encodes words in linear time, reusing the table rows for the prefix shared with the previous word."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(model.compatible)
        self._word = ""
        self._states = [""]
        self._last_pieces = [""]

    def encode(self, word: str) -> list[int]:
        """Return the ids of a word, including its leading spaces. Out-of-vocabulary characters use byte fallback."""
        self._fill(word)
        vocab = self._model.ids
        last_pieces = self._last_pieces
        ids = []
        end = len(word)
        while end:
            piece = last_pieces[end]
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids += [self._model.byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def _fill(self, word: str) -> None:
        matches = self._model.matches
        states = self._states
        last_pieces = self._last_pieces
        prefix_length, self._word = len(commonprefix((word, self._word))), word
        del states[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
        for character in word[prefix_length:]:
            state = states[-1] + character
            while state not in matches:
                state = state[1:]
            for piece in matches[state]:
                if self._compatible(last_pieces[-len(piece)], piece):
                    break
            else:
                piece = character
            states.append(state)
            last_pieces.append(piece)
