"""Feature extraction for the PII tagger: token shapes, preceding cues and repeated tokens."""

import math
import re
import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hirewood.llm.arrays import lengths_to_bounds, byte_values, row_indices, run_bounds
from hirewood.llm.pii_examples import CUE_MARKS, cue_phrases
from hirewood.llm.pii_patterns import KINDS, Span
from hirewood.llm.skip_chain import Graph
from hirewood.llm.words import split_words

NUM_LABELS = 1 + len(KINDS)

_CUE_PHRASES = cue_phrases()
_CUE_WORDS = sorted({word for phrase in _CUE_PHRASES for word in phrase})
_PUNCTUATION = string.punctuation.replace("+", "")
_AREA_CODE = re.compile(rf"[{re.escape(_PUNCTUATION)}]*\([0-9]{{2,5}}\)")

# Token classes.
_LOWER, _TITLE, _UPPER, _NUMBER, _MIXED, _ADDRESS, _MARK = range(_CLASSES := 7)

# Trailing punctuation types; 0 means none.
_SENTENCE_END, _CLAUSE_END = range(1, _ENDINGS := 3)

# Bucket boundaries for a token's digit count and length.
_DIGIT_STEPS = (1, 3, 4, 5, 7, 8, 10, 12, 14)
_LENGTH_STEPS = (3, 8, 16)
_TOKEN_SHAPE_DIMS = (_CLASSES, len(_DIGIT_STEPS) + 1, len(_LENGTH_STEPS) + 1, 2, 2, 2)

# Feature count and maximum weight per template. Only cues and patterns can have positive weights,
# so capitalisation or digits alone never make a token an entity.
_FEATURE_TEMPLATES = {
    "shape": (math.prod(_TOKEN_SHAPE_DIMS), 0.0),
    "class and punctuation before": (_CLASSES * _ENDINGS, -0.3),
    "cue word": (len(_CUE_WORDS) + 1, 0.0),
    "class after a cue": (_CLASSES * NUM_LABELS, math.inf),
    "class second after a cue": (_CLASSES * NUM_LABELS, math.inf),
    "pattern": (NUM_LABELS, math.inf),
}
_FEATURE_OFFSETS = lengths_to_bounds(
    np.array([size for size, _ in _FEATURE_TEMPLATES.values()])
)


def max_feature_weights() -> np.ndarray:
    """Return each feature's maximum weight. Features for a missing cue or pattern are capped at 0."""
    max_weights = [
        np.full(size, cap, "f4") for size, cap in _FEATURE_TEMPLATES.values()
    ]
    for caps in max_weights:
        caps[::NUM_LABELS] = np.minimum(caps[::NUM_LABELS], 0)
    return np.concatenate(max_weights)


def may_have_cues(texts: pa.Array) -> np.ndarray:
    space, punct = r"[\t-\r =]", f"[{CUE_MARKS}]*"
    sep = f"{punct}{space}+{punct}"
    phrases = "|".join(sep.join(map(re.escape, phrase)) for phrase in _CUE_PHRASES)
    return np.array(
        pc.match_substring_regex(texts, f"(?i)(^|{space}){punct}({phrases}){sep}")
    )


class Tokens:
    """A batch of texts tokenised on whitespace and `=`. Each distinct token is analysed once."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(pc.replace_substring(texts, "=", " "))
        self.bounds = self._words.bounds
        self.text_of = row_indices(self.bounds)
        self._spelling, unique_hashes = pd.factorize(self._words.hashes())
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[self._spelling] = np.arange(len(self._spelling))
        self._spellings = self._words.joined(
            representatives, np.arange(len(representatives) + 1)
        )
        self._cores = pc.ascii_trim(self._spellings, _PUNCTUATION)
        self._attributes = _attributes(self._spellings, self._cores)

    def graph(self, pattern_labels: np.ndarray) -> Graph:
        src = np.flatnonzero(self.text_of[1:] == self.text_of[:-1])
        return Graph(
            self._features(pattern_labels), np.stack([src, src + 1]), self._skips()
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each token's label from an overlapping span in its text, or 0 if there is none."""
        starts, ends, text_starts = self._code_points
        labels = np.zeros(len(starts), np.int64)
        for offset, text_spans in zip(text_starts, spans, strict=False):
            for span in text_spans:
                first = np.searchsorted(ends, offset + span.start, "right")
                stop = np.searchsorted(starts, offset + span.end)
                labels[first:stop] = KINDS.index(span.kind) + 1
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert runs of the same entity label to spans per text, trimming outer punctuation."""
        starts, ends, text_starts = self._code_points
        spans: list[list[Span]] = [[] for _ in self.bounds[1:]]
        runs = run_bounds(self.text_of * NUM_LABELS + labels)
        for run in np.flatnonzero(labels[runs[:-1]]):
            first, last = runs[run], runs[run + 1] - 1
            first_token, last_token = (
                self._spellings[self._spelling[i]].as_py() for i in (first, last)
            )
            offset = text_starts[self.text_of[first]]
            start = int(ends[first] - offset) - len(first_token.lstrip(_PUNCTUATION))
            end = int(starts[last] - offset) + len(last_token.rstrip(_PUNCTUATION))
            # Include the opening parenthesis of an area code in the span.
            start -= bool(_AREA_CODE.match(first_token))
            if start < end:
                spans[self.text_of[first]].append(
                    Span(KINDS[labels[first] - 1], start, end, False)
                )
        return spans

    @cached_property
    def _code_points(self) -> list[np.ndarray]:
        """Code point offsets of token starts, token ends and text starts."""
        words = self._words
        continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
        byte_offsets = words.starts, words.ends, words.byte_bounds
        return [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        ]

    def _features(self, pattern_labels: np.ndarray) -> np.ndarray:
        attrs = {
            name: values[self._spelling] for name, values in self._attributes.items()
        }
        prev_ending = self._previous(attrs["ending"], _SENTENCE_END)
        prev_cue = self._previous(attrs["cue"], len(_CUE_WORDS))
        cue_labels = _build_cue_label_table()[
            self._previous(prev_cue, len(_CUE_WORDS)), prev_cue
        ]
        continuation_labels = self._previous(cue_labels, 0) * (prev_ending == 0)
        continuation_labels *= self._previous(attrs["class"], _MARK) == attrs["class"]
        features = [
            attrs["shape"],
            attrs["class"] * _ENDINGS + prev_ending,
            attrs["cue"],
            attrs["class"] * NUM_LABELS + cue_labels,
            attrs["class"] * NUM_LABELS + continuation_labels,
            pattern_labels,
        ]
        return np.stack(features) + _FEATURE_OFFSETS[:-1, None]

    def _previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        return np.where(
            np.diff(self.text_of, prepend=-1), fill_value, np.roll(values, 1)
        )

    def _skips(self) -> np.ndarray:
        """Build skip edges between a text's candidate entity tokens with equal letters and digits.
        Each links only to the previous and first occurrences, which keeps the edge count linear.
        """
        token_class = self._attributes["class"]
        min_length = np.where(token_class <= _UPPER, 3, 6)
        is_candidate = (token_class != _LOWER) & (
            pc.binary_length(self._cores).to_numpy() >= min_length
        )
        normalised = pc.replace_substring_regex(
            self._cores.filter(is_candidate), r"'s$|[^\pL\pN]", ""
        )
        match_keys = np.zeros(len(token_class), np.int64)
        match_keys[is_candidate] = (
            pc.utf8_lower(normalised).dictionary_encode().indices.to_numpy()
        )
        tokens = np.flatnonzero(is_candidate[self._spelling])
        group_keys = (
            self.text_of[tokens] * len(token_class) + match_keys[self._spelling[tokens]]
        )
        order = np.argsort(group_keys, kind="stable")
        bounds = run_bounds(group_keys[order])
        positions = np.arange(len(order))
        group_starts = np.repeat(bounds[:-1], np.diff(bounds))
        to_previous = np.stack([positions - 1, positions])[:, positions > group_starts]
        to_first = np.stack([group_starts, positions])[:, positions > group_starts + 1]
        return tokens[order][np.hstack([to_previous, to_first])]


def _build_cue_label_table() -> np.ndarray:
    """Build a lookup table from the indices of the two preceding cue words to the implied label."""
    labels = np.zeros((len(_CUE_WORDS) + 1,) * 2, np.int64)
    for phrase in sorted(_CUE_PHRASES, key=len):
        labels[..., *map(_CUE_WORDS.index, phrase)] = (
            KINDS.index(_CUE_PHRASES[phrase]) + 1
        )
    return labels


def _attributes(tokens: pa.Array, stripped_tokens: pa.Array) -> dict[str, np.ndarray]:
    """Compute token attributes from the raw tokens and their punctuation-stripped forms."""
    data, bounds = byte_values(stripped_tokens)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        token_indices = np.searchsorted(bounds, np.flatnonzero(mask), "right") - 1
        return np.bincount(token_indices, minlength=len(stripped_tokens))

    lengths = np.diff(bounds)
    digits = count_bytes((data >= ord("0")) & (data <= ord("9")))
    dots, dashes, at_signs = (count_bytes(data == ord(char)) for char in ".-@")
    other_punct = count_bytes(
        (data == ord(":")) | (data == ord("+")) | (data == ord(","))
    )
    is_capitalised = np.array(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(stripped_tokens, 0, 1))
    )
    class_masks = {
        _MARK: lengths == 0,
        _ADDRESS: at_signs > 0,
        _NUMBER: (digits > 0) & (digits + dots + dashes + other_punct == lengths),
        _MIXED: digits > 0,
        _UPPER: np.array(pc.utf8_is_upper(stripped_tokens)),
        _TITLE: is_capitalised,
    }
    token_class = np.select(list(class_masks.values()), list(class_masks), _LOWER)

    raw_data, raw_bounds = byte_values(tokens)
    first_byte = raw_data[raw_bounds[:-1]]
    last_byte = raw_data[raw_bounds[1:] - 1]
    digit_bucket = np.digitize(digits * (token_class == _NUMBER), _DIGIT_STEPS)
    punct_flags = dots > 0, dashes > 0, first_byte == ord("(")
    shape = token_class, digit_bucket, np.digitize(lengths, _LENGTH_STEPS), *punct_flags
    endings = [np.isin(last_byte, list(b".!?")), np.isin(last_byte, list(b",;:"))]
    cues = pc.index_in(
        pc.ascii_lower(pc.ascii_trim(tokens, CUE_MARKS)), pa.array(_CUE_WORDS)
    )
    return {
        "class": token_class,
        "shape": np.ravel_multi_index(shape, _TOKEN_SHAPE_DIMS),
        "cue": cues.fill_null(len(_CUE_WORDS)).to_numpy(),
        "ending": np.select(endings, [_SENTENCE_END, _CLAUSE_END]),
    }
