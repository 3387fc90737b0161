"""A minimal acyclic transducer from words to id sequences, with a memory-mappable file format.

Words are added in sorted order, and each finalized state is merged with any equivalent registered
state (Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
Ids are emitted as soon as all words passing through a state agree on them, so common suffixes
share their states.
"""

import mmap
from collections.abc import Mapping, Sequence
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from hirewood.llm.arrays import lengths_to_bounds, take_rows

# Labels are byte values, plus an end-of-word label whose arc emits any remaining ids.
_END_LABEL = 256
_NUM_LABELS = 257

Ids = tuple[int, ...]
Arc = tuple[int, Ids, int]


class Transducer(NamedTuple):
    """A transducer stored as arcs sorted by `state * 257 + label`.

    State 0 is the accepting state, and the last state is the start state.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    output_bounds: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        states = _build_minimal_states(lexicon)
        outputs: dict[Ids, int] = {(): 0}
        arcs = [
            (state * _NUM_LABELS + label, target, outputs.setdefault(ids, len(outputs)))
            for state, state_arcs in enumerate(states)
            for label, ids, target in state_arcs
        ]
        bounds = lengths_to_bounds(np.array([len(ids) for ids in outputs])).astype(
            "<u4"
        )
        ids = np.fromiter(chain.from_iterable(outputs), "<u4")
        return cls(*np.array(arcs, "<u4").reshape(-1, 3).T.copy(), bounds, ids)

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a file serialized by `to_bytes`, so workers on one host share one copy."""
        with open(path, "rb") as file:
            values = np.frombuffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<u4"
            )
        sizes, body = np.split(values, [len(cls._fields)])
        return cls(*np.split(body, lengths_to_bounds(sizes)[1:-1]))

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [np.array([len(field) for field in self], "<u4"), *self]
        ).tobytes()

    @property
    def start(self) -> int:
        return int(self.arc_keys[-1]) // _NUM_LABELS if len(self.arc_keys) else 0

    def look_up(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of words and return the accepted words' indices, ids and id offsets."""
        labels = np.insert(data.astype("<u4"), bounds[1:], _END_LABEL)
        label_bounds = bounds + np.arange(len(bounds))
        emitted = np.zeros(len(labels), np.int64)
        accepted = np.zeros(len(labels), bool)
        positions = label_bounds[:-1] if self.start else label_bounds[:0]
        states = np.full(len(positions), self.start, "<u4")
        while len(positions):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.arc_keys, lookup_keys), len(self.arc_keys) - 1
            )
            found = self.arc_keys[arcs] == lookup_keys
            positions, arcs = positions[found], arcs[found]
            emitted[positions], states = self.arc_outputs[arcs], self.arc_targets[arcs]
            accepted[positions] = states == 0
            positions = positions[states != 0] + 1
            states = states[states != 0]
        word_indices = np.flatnonzero(accepted[label_bounds[1:] - 1])
        outputs, word_bounds = take_rows(emitted, label_bounds, word_indices)
        ids, id_bounds = take_rows(
            self.output_ids, self.output_bounds.astype(np.int64), outputs
        )
        return word_indices, ids, id_bounds[word_bounds]


def _build_minimal_states(
    lexicon: Mapping[bytes, Sequence[int]],
) -> list[tuple[Arc, ...]]:
    """Return the arcs (label, ids, target) of each state, in reverse topological order."""
    register: dict[tuple[Arc, ...], int] = {(): 0}
    # States along the last word added. Their arcs hold the full output from the start of the word.
    path: list[list[Arc]] = [[]]
    previous_word = b""

    def finalize_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = sorted(path.pop())
            prefix = commonprefix([ids for _, ids, _ in arcs])
            state_arcs = tuple(
                (label, ids[len(prefix) :], target) for label, ids, target in arcs
            )
            state = register.setdefault(state_arcs, len(register))
            path[-1].append((previous_word[len(path) - 1], prefix, state))

    for word in sorted(lexicon):
        finalize_suffix(len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END_LABEL, tuple(lexicon[word]), 0))
        previous_word = word
    finalize_suffix(0)
    return [*register, tuple(sorted(path[0]))]
