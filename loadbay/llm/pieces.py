"""SentencePiece vocabulary loading and tokenization by edge relaxation over the piece lattice.

For a unigram model, the best path has the highest total score. For a BPE model, it is the unique
path on which every adjacent pair is compatible: running BPE on the pair alone reproduces the same
two pieces. This is equivalent to running BPE on the whole text, because the first merge across a
boundary between two pieces would also occur without the surrounding context.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.suffix_array import SEPARATOR, Patterns, find_occurrences
from loadbay.llm.tasks import find_run_bounds

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PIECE = -1
_MAX_LATTICE_BYTES = 384 << 10
_PAIR_CACHE_SIZE = 1 << 19


@dataclass
class PieceModel:
    """A SentencePiece tokenizer. Ids missing from `scores` are byte fallback or special tokens."""

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    is_bpe: bool
    leading_space: bool
    _neighbours: "_Neighbours" = field(init=False, repr=False)
    _patterns: Patterns = field(init=False, repr=False)

    def __post_init__(self):
        texts = {piece_id: self.surfaces[piece_id].decode() for piece_id in self.scores}
        if (
            any(re.search("[^ ] ", text) for text in texts.values())
            or len(self.byte_ids) != 256
        ):
            raise ValueError("the model must split at spaces and have byte fallback")
        self._neighbours = _Neighbours(texts, self.scores)
        self._patterns = Patterns.of(
            [self.surfaces[piece_id] for piece_id in self.scores]
        )

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a BPE or unigram model file. It must use byte fallback and not normalise text."""
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("the model must be of the BPE or the unigram kind")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError("the model must not normalise text")

        surfaces, scores, byte_ids = [], {}, []
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece.NORMAL:
                surfaces.append(piece.piece.replace(_SPACE_MARK, " ").encode())
                scores[piece_id] = piece.score
            elif piece.type == piece.BYTE:
                surfaces.append(bytes([int(piece.piece[1:-1], 16)]))
                byte_ids.append(piece_id)
            elif piece.type in (piece.CONTROL, piece.UNKNOWN):
                surfaces.append(b"")
            else:
                raise ValueError("the model must have no user-defined or unused pieces")
        byte_ids.sort(key=surfaces.__getitem__)
        is_bpe = trainer.model_type == trainer.BPE
        return cls(surfaces, scores, byte_ids, is_bpe, normalizer.add_dummy_prefix)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode texts as ids. Pieces never span words, so each distinct word is segmented once."""
        prefix = b" " * self.leading_space
        words, word_offsets = _split_words(
            [text and prefix + text for text in texts.to_pylist()]
        )
        dict_encoded = words.dictionary_encode()
        sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()
        segmented = [
            self._segment(dict_encoded.dictionary[start:stop].to_pylist())
            for start, stop in zip(
                *find_run_bounds((sizes.cumsum() - sizes) // _MAX_LATTICE_BYTES)
            )
        ]
        ids_by_word = pa.concat_arrays(segmented).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, skipping special, unknown and null ids."""
        in_vocab = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.surfaces))
        )
        piece_ids = pc.if_else(
            in_vocab.fill_null(False), ids.values, len(self.surfaces)
        )
        surfaces = pa.array([*self.surfaces, b""]).take(piece_ids)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, surfaces), pa.scalar(b"")
        )
        has_dummy_prefix = pc.and_(pc.starts_with(texts, " "), self.leading_space)
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _segment(self, words: list[bytes]) -> pa.ListArray:
        """Segment words by relaxing their concatenated lattice and backtracking the best paths.

        Unreachable positions are bytes of out-of-vocabulary characters and use byte fallback.
        """
        text = SEPARATOR.join([*words, b""])
        byte_values = np.frombuffer(text, np.uint8)
        word_ends = np.flatnonzero(byte_values == SEPARATOR[0])
        sizes = np.diff(word_ends, prepend=-1)
        offsets_in_word = np.arange(len(text)) - np.repeat(word_ends + 1 - sizes, sizes)
        best_ids = self._relax(self._edges(text, offsets_in_word), len(text))

        piece_lengths = np.array([*map(len, self.surfaces), 1])
        is_token_end = np.zeros(len(text), bool)
        positions = word_ends
        while len(positions):
            is_token_end[positions] = True
            positions = positions - piece_lengths[best_ids[positions]]
            positions = positions[offsets_in_word[positions] > 0]
        token_ends = np.flatnonzero(is_token_end)
        fallback_ids = np.array(self.byte_ids, np.int32)[byte_values[token_ends - 1]]
        ids = np.where(
            best_ids[token_ends] == _NO_PIECE, fallback_ids, best_ids[token_ends]
        )
        offsets = np.searchsorted(token_ends, np.append(-1, word_ends), "right")
        return pa.ListArray.from_arrays(offsets, ids)

    def _edges(
        self, text: bytes, offsets_in_word: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield lattice edges as (starts, ends, piece ids), batched by end offset within a word."""
        starts, pattern_ids = find_occurrences(text, self._patterns)
        ends = starts + self._patterns.lengths[pattern_ids]
        piece_ids = np.fromiter(self.scores, np.int32)[pattern_ids]
        end_offsets = offsets_in_word.astype(np.min_scalar_type(offsets_in_word.max()))[
            ends
        ]
        order = np.argsort(end_offsets, kind="stable")
        for batch_start, batch_stop in pairwise(
            [0, *np.bincount(end_offsets).cumsum().tolist()]
        ):
            indices = order[batch_start:batch_stop]
            yield starts[indices], ends[indices], piece_ids[indices]

    def _relax(
        self, edge_batches: Iterable[tuple[np.ndarray, ...]], size: int
    ) -> np.ndarray:
        """Return the last piece id on the best path to each position, vectorised across words."""
        best_ids = np.full(size, _NO_PIECE, np.int32)
        best_scores = np.zeros(size)
        piece_scores = np.zeros(len(self.surfaces))
        piece_scores[list(self.scores)] = list(self.scores.values())
        for starts, ends, piece_ids in edge_batches:
            if self.is_bpe:
                is_best = self._neighbours.stay_apart(best_ids[starts], piece_ids)
            else:
                path_scores = best_scores[starts] + piece_scores[piece_ids]
                best_scores[ends] = -inf
                np.maximum.at(best_scores, ends, path_scores)
                is_best = path_scores == best_scores[ends]
            best_ids[ends[is_best]] = piece_ids[is_best]
        return best_ids


class _Neighbours(dict):
    """A cache of pair compatibility: whether BPE on two concatenated pieces reproduces them."""

    def __init__(self, texts: dict[int, str], scores: dict[int, float]):
        self._texts = texts
        self._histories = {_NO_PIECE: [(-inf, "", "")]}
        self._scores = {text: scores[piece_id] for piece_id, text in texts.items()}

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the (left, right) piece pairs that are compatible."""
        if len(self) > _PAIR_CACHE_SIZE:
            self.clear()
        pair_keys = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        is_compatible = map(self.__getitem__, pair_keys.dictionary.to_numpy().tolist())
        return np.fromiter(is_compatible, bool)[pair_keys.indices.to_numpy()]

    def __missing__(self, pair_key: int) -> bool:
        self[pair_key] = self._replay(*divmod(pair_key, 1 << 32))
        return self[pair_key]

    def _replay(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left = iter(self._history(left_id))
        right = iter(self._history(right_id))
        (left_score, _, left_last), (right_score, right_first, _) = next(left), next(
            right
        )
        while True:
            boundary_score = self._scores.get(
                left_last and left_last + right_first, -inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return right_first == self._texts[right_id]
            if left_score >= right_score:
                left_score, _, left_last = next(left)
            else:
                right_score, right_first, _ = next(right)

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (merge score, first symbol, last symbol) before each merge within a piece.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        if piece_id not in self._histories:
            symbols = list(self._texts[piece_id])
            history = self._histories.setdefault(piece_id, [])
            while True:
                scores = [
                    self._scores.get(left + right, -inf)
                    for left, right in pairwise(symbols)
                ]
                history.append(
                    (best_score := max(scores, default=-inf), symbols[0], symbols[-1])
                )
                if best_score == -inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return self._histories[piece_id]


def _split_words(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words before each run of spaces.

    Also return the index of each text's first word, followed by the total word count.
    """
    joined = b"".join(texts)
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, text_starts)
