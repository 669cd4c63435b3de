"""A mapping from words to token ids, compiled into a minimal acyclic finite-state transducer (FST).

Outputs are emitted as soon as the input prefix determines them, and equivalent states are merged (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2001), so words share both prefixes and suffixes.
The FST is stored as flat arrays and read directly from a memory-mapped file.
"""

import os
from collections.abc import Mapping
from itertools import chain, groupby

import numpy as np

from tickerloom.llm.words import lengths_to_offsets, concat_ranges

# Label of the end-of-word arc. This byte never occurs in UTF-8.
_END = 0xFF
# Each state stores its arc labels as four 64-bit masks, each paired with the index of its first arc.
_LAYOUT = {
    "masks": "<u8",
    "first_arcs": "<i4",
    "targets": "<i4",
    "output_offsets": "<i4",
    "outputs": "<i4",
}


def compile_lexicon(ids_by_word: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile the mapping into a serialised FST. The last state is the start state."""
    state_ids: dict[tuple, int] = {}

    def build_state(
        entries: list[tuple[bytes, tuple[int, ...]]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            prefix = os.path.commonprefix([ids for _, ids in group])
            arcs.append(
                (
                    label,
                    prefix[n_emitted:],
                    build_state([] if label == _END else group, depth + 1, len(prefix)),
                )
            )
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    build_state(
        sorted((word + bytes([_END]), ids) for word, ids in ids_by_word.items()), 0, 0
    )
    arcs = list(chain.from_iterable(state_ids))
    labels, outputs, targets = ([arc[field] for arc in arcs] for field in range(3))
    has_arc = np.zeros((len(state_ids), 256), bool)
    has_arc[
        np.repeat(
            np.arange(len(state_ids)), [len(state_arcs) for state_arcs in state_ids]
        ),
        labels,
    ] = True
    masks = np.packbits(has_arc, bitorder="little").view("<u8")
    first_arcs = lengths_to_offsets(np.bitwise_count(masks))[:-1]
    output_offsets = lengths_to_offsets([len(ids) for ids in outputs])
    arrays = [
        masks,
        first_arcs,
        targets,
        output_offsets,
        list(chain.from_iterable(outputs)),
    ]
    header = np.array([len(values) for values in arrays], "<u8").tobytes()
    return header + b"".join(
        np.array(values, dtype).tobytes()
        for values, dtype in zip(arrays, _LAYOUT.values())
    )


class Lexicon:
    """A compiled lexicon, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        buffer = np.memmap(path, mode="r")
        offset = 8 * len(_LAYOUT)
        arrays = []
        for count, dtype in zip(
            np.frombuffer(buffer, "<u8", len(_LAYOUT)).tolist(), _LAYOUT.values()
        ):
            arrays.append(np.frombuffer(buffer, dtype, count, offset))
            offset += arrays[-1].nbytes
        (
            self._masks,
            self._first_arcs,
            self._targets,
            self._output_offsets,
            self._outputs,
        ) = arrays
        self.n_states = len(self._masks) // 4

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up all words ``data[offsets[i]:offsets[i + 1]]`` in one vectorised traversal.

        Returns the token ids of the words found and each token's word index. Token order is preserved within a word.
        """
        data = np.insert(data, offsets[1:], _END)
        word_indices = np.arange(len(offsets) - 1)
        positions = offsets[:-1] + word_indices
        states = np.full(len(word_indices), self.n_states - 1)
        is_found = np.zeros(len(word_indices), bool)
        traversed = [(word_indices[:0], word_indices[:0])]
        while len(word_indices):
            labels = data[positions]
            slots = states * 4 + (labels >> 6)
            bits = np.uint64(1) << (labels & 63)
            masks = self._masks[slots]
            arcs = self._first_arcs[slots] + np.bitwise_count(
                masks & bits - np.uint64(1)
            )
            has_arc = masks & bits != 0
            traversed.append((word_indices[has_arc], arcs[has_arc]))
            is_found[word_indices[has_arc & (labels == _END)]] = True
            active = np.flatnonzero(has_arc & (labels != _END))
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = self._targets[arcs[active]]

        word_indices, arcs = map(np.concatenate, zip(*traversed))
        starts = self._output_offsets[arcs]
        lengths = (self._output_offsets[arcs + 1] - starts) * is_found[word_indices]
        return self._outputs[concat_ranges(starts, lengths)], np.repeat(
            word_indices, lengths
        )
