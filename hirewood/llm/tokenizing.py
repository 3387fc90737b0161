"""Cached tokenization with the `tokenizers` library, encoding each distinct word once per worker.

Texts are split before the last space or line feed that precedes a word. Common pre-tokenizers end
a token there anyway, so the pieces can be encoded independently and cached.
"""

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hirewood.llm.arrays import binary_array, lengths_to_bounds, byte_values, take_rows

# Larger chunks contain more duplicate words; this size keeps a chunk's token ids under 50 MB.
CHUNK_BYTES = 4 << 20

_REMEMBERED_PIECES = 600_000
_MAX_CACHE_BYTES = 16 << 20
_PIECES_PER_CALL = 256

# The possible first bytes of a Unicode whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]

_PROBE_TEXT = "It's  a probe,\n\nwith 12 parts \n and\ttabs. "


def split_into_pieces(
    texts: pa.Array, added_tokens: list[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pieces of all texts, and each text's offsets into them."""
    data, text_bounds = byte_values(texts)
    can_start_word = np.ones(256, bool)
    # Whitespace before an added token is tokenized as if the text ended there.
    can_start_word[
        _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
    ] = False
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    is_boundary[spaces[can_start_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    piece_bounds = np.flatnonzero(is_boundary)
    pieces = binary_array(data, piece_bounds).view(pa.string())
    return pieces.dictionary_encode(), np.searchsorted(piece_bounds, text_bounds)


class PieceTokenizer:
    """Batched, cached equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content for token in added_tokens]
        self._pieces = pa.array([], pa.string())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        crosses_words = any(
            token.rstrip or len(token.content.split()) != 1 for token in added_tokens
        )
        if (
            crosses_words
            or self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() != expected
        ):
            raise ValueError("This tokenizer's tokens reach across words.")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, with `end_id` after each text, and their offsets."""
        self._forget_latest()
        pieces, text_bounds = split_into_pieces(texts, self._added_tokens)
        cache_indices = (
            pc.index_in(pieces.dictionary, self._pieces).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._remember(pieces.dictionary.take(cache_misses))
        ids, piece_bounds = take_rows(
            self._ids, self._bounds, cache_indices[pieces.indices.to_numpy()]
        )
        bounds = piece_bounds[text_bounds]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _remember(self, pieces: pa.Array) -> None:
        texts = pieces.to_numpy(zero_copy_only=False)
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL].tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_bounds(
            np.concatenate(lengths)
        )

    def _forget_latest(self) -> None:
        """Bound memory by evicting the newest cache entries; frequent words tend to come first."""
        n_within_budget = (
            np.searchsorted(byte_values(self._pieces)[1], _MAX_CACHE_BYTES) - 1
        )
        cache_size = min(n_within_budget, _REMEMBERED_PIECES)
        self._pieces, self._bounds = (
            self._pieces[:cache_size],
            self._bounds[: cache_size + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]


def distribute_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], PieceTokenizer]:
    """Broadcast a tokenizer file and return a function that gets the worker-local tokenizer."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def get_tokenizer() -> PieceTokenizer:
        # A worker reuses the broadcast value across tasks, so the piece cache persists too.
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = PieceTokenizer(state["definition"])
        return state["tokenizer"]

    return get_tokenizer


def max_token_id(path: str) -> int:
    definition = json.loads(Path(path).read_text("utf-8"))
    added_ids = (token["id"] for token in definition["added_tokens"])
    return max([*definition["model"]["vocab"].values(), *added_ids])
