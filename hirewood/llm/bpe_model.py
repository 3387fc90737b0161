"""Pre-tokenization and merging for a BPE tokenizer definition with an end-of-word suffix."""

import heapq
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hirewood.llm.arrays import lengths_to_bounds, byte_values, concat_ranges

# The normalizers and pre-tokenizer pattern that the tokenizer definition must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

# A Latin word with trailing punctuation, normalized and split identically in all Unicode versions.
_PLAIN_PIECE_PATTERN = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-įĲ-ž]*[!-&(-/:;=-@]*$"
_PUNCTUATION = '!"#$%&()*+,-./:;=>?@'

# Words up to this length use vectorized merging; longer ones are merged individually with a heap.
_SHORT_WORD_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class WordSplitter:
    """Normalizes text pieces and pre-tokenizes them into words that BPE encodes independently."""

    def __init__(self, definition: dict):
        steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        normalizers = (definition["normalizer"] or {}).get("normalizers")
        if normalizers != _NORMALIZERS or steps[0].get("pattern") != _WORD_PATTERN:
            raise ValueError(
                "Expected a lower-casing BPE tokenizer that splits at words."
            )
        self.added_tokens = [token["content"] for token in definition["added_tokens"]]
        model = {"type": "BPE", "vocab": {}, "merges": []}
        minimal_config = definition | {
            "pre_tokenizer": steps[0],
            "model": model,
            "added_tokens": [],
        }
        self._steps = Tokenizer.from_str(json.dumps(minimal_config))

    def split(self, pieces: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words and their per-piece bounds. Each added token is a separate word."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_PIECE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        fallback_idx = np.flatnonzero(~is_plain)
        lowered = pc.utf8_lower(pc.ascii_ltrim_whitespace(pieces.take(plain_idx)))
        letters = pc.ascii_rtrim(lowered, _PUNCTUATION)
        # Reuse the buffer of `lowered`, adding an offset between each word and its punctuation.
        data, bounds = byte_values(lowered)
        offsets = np.repeat(bounds, 2)[:-1]
        offsets[1::2] += pc.binary_length(letters).to_numpy()
        plain_words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        texts = pieces.take(fallback_idx).to_pylist()
        word_lists = [self._words(text, self.added_tokens) for text in texts]
        fallback_words = pa.array(word_lists, pa.list_(pa.string()))
        words = pa.concat_arrays(
            [plain_words.cast(pa.string()), fallback_words.flatten()]
        )
        piece_idx = np.concatenate(
            [
                np.repeat(plain_idx, 2),
                fallback_idx[fallback_words.value_parent_indices()],
            ]
        )
        order = np.argsort(piece_idx, kind="stable")
        order = order[pc.binary_length(words).to_numpy()[order] > 0]
        counts = np.bincount(piece_idx[order], minlength=len(pieces))
        return words.take(order).dictionary_encode(), lengths_to_bounds(counts)

    def _words(self, text: str, added_tokens: list[str]) -> list[str]:
        if not added_tokens:
            normalized = self._steps.normalizer.normalize_str(text)
            return [
                word
                for word, _ in self._steps.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        token, *remaining_tokens = added_tokens
        parts = text.split(token)
        return [
            word
            for part in parts
            for word in (token, *self._words(part, remaining_tokens))
        ][1:]


class BpeMerger:
    """Applies exact BPE merges: the lowest-ranked pair first, with ties going to the leftmost."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._inner = np.array([vocabulary[char] for char in _bytes_to_unicode()])
        self._final = np.array(
            [vocabulary[char + suffix] for char in _bytes_to_unicode()]
        )
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self._merged = np.array([vocabulary[a + b] for a, b in merges])
        added_tokens = definition["added_tokens"]
        self._added_tokens = pa.array(
            [token["content"] for token in added_tokens], pa.string()
        )
        self._added_ids = np.array([token["id"] for token in added_tokens], np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their per-word bounds. Words must be non-empty."""
        data, bounds = byte_values(words)
        starts, lengths = bounds[:-1], np.diff(bounds)
        ids = self._inner[data]
        ids[bounds[1:] - 1] = self._final[data[bounds[1:] - 1]]
        added_idx = pc.index_in(words, self._added_tokens).fill_null(-1).to_numpy()
        ids[starts[added_idx >= 0]], lengths[added_idx >= 0] = (
            self._added_ids[added_idx[added_idx >= 0]],
            1,
        )
        is_long = lengths > _SHORT_WORD_BYTES
        self._merge_short(ids, starts, lengths, np.flatnonzero(~is_long))
        for i in np.flatnonzero(is_long):
            merged = self._merge_long(ids[bounds[i] : bounds[i + 1]].tolist())
            ids[starts[i] : starts[i] + len(merged)], lengths[i] = merged, len(merged)
        return ids[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge_short(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        word_idx: np.ndarray,
    ) -> None:
        """Merge in place, batching words by length. Each merge moves a word to the next batch."""
        pending, symbols, ranks = word_idx[:0], None, None
        initial_lengths = lengths[word_idx]
        for length in range(initial_lengths.max(initial=0), 0, -1):
            new_words = word_idx[initial_lengths == length]
            new_symbols = ids[starts[new_words, None] + np.arange(length)]
            new_ranks = np.full(new_symbols.shape, _NO_MERGE)
            new_ranks[:, :-1].flat = self._ranks(
                new_symbols[:, :-1].ravel(), new_symbols[:, 1:].ravel()
            )
            active = np.concatenate([pending, new_words])
            symbols = (
                np.concatenate([symbols, new_symbols]) if len(pending) else new_symbols
            )
            ranks = np.concatenate([ranks, new_ranks]) if len(pending) else new_ranks
            done = ranks.min(axis=1) == _NO_MERGE
            ids[starts[active[done], None] + np.arange(length)] = symbols[done]
            lengths[active[done]] = length
            pending = active[~done]
            if len(pending):
                symbols, ranks = self._merge_once(symbols[~done], ranks[~done])

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row. `ranks` holds the merge rank of each symbol with the next one."""
        rows = np.arange(len(symbols))
        best = ranks.argmin(axis=1)
        symbols[rows, best] = self._merged[ranks[rows, best]]
        ranks[rows, best] = _NO_MERGE
        keep = np.arange(symbols.shape[1]) != best[:, None] + 1
        symbols = symbols[keep].reshape(len(rows), -1)
        ranks = ranks[keep].reshape(len(rows), -1)
        for left in (best - 1, best):
            in_bounds = (left >= 0) & (left + 1 < symbols.shape[1])
            row, column = rows[in_bounds], left[in_bounds]
            ranks[row, column] = self._ranks(
                symbols[row, column], symbols[row, column + 1]
            )
        return symbols, ranks

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word in O(n log n). A symbol merged into its left neighbor is marked -1."""
        symbols = [-1, *symbols, -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(1, len(symbols) - 2):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if symbols[pos] << 32 | symbols[right] == pair:
                symbols[pos], symbols[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]


def build_id_to_token(definition: dict) -> pa.Array:
    """Return the token strings indexed by id, with null for unassigned ids."""
    tokens = {token_id: text for text, token_id in definition["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in definition["added_tokens"]}
    return pa.array(
        [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.string()
    )


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: printable bytes as is, the rest mapped from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]
