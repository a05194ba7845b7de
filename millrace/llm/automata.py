"""Weighted acyclic automata over words, small enough to fit in a single task and a single row.

Each path from the start state represents an n-gram, whose count is the weight of the last arc. A zero-weight arc
only serves as a prefix of longer n-grams. Arcs are stored in one layer per position, so each operation takes a few
vectorized steps per layer and never loops over n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.functions.arrow import to_numpy
from millrace.llm.arrays import (
    counts_to_offsets,
    from_binary_array,
    ragged_indices,
    to_binary_array,
)

# Padding sentinel for shorter rows of labels. It sorts before every label.
END = -1


@dataclass(frozen=True)
class Layer:
    """Arcs sorted by source state and label. Their targets are the source states of the next layer."""

    sources: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    @classmethod
    def branching(
        cls, sources: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Layer:
        """Build a trie layer, in which each arc has a distinct target state."""
        return cls(sources, labels, weights, np.arange(len(labels)))

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each outgoing arc of ``states``, return its source's index in ``states`` and the arc index."""
        offsets = counts_to_offsets(
            np.bincount(self.sources, minlength=states.max(initial=0) + 1)
        )
        state_idx, local_idx = ragged_indices(offsets[states + 1] - offsets[states])
        return state_idx, offsets[states][state_idx] + local_idx

    def seek(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each (state, label) pair, return the arc's index or insertion point and whether the arc exists."""
        keys = self.sources << 32 | self.labels
        search_keys = states << 32 | labels
        arc_idx = np.searchsorted(keys, search_keys)
        return arc_idx, np.searchsorted(keys, search_keys, "right") > arc_idx


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton mapping n-grams to counts. Labels index into the sorted binary ``symbols``."""

    symbols: pa.Array
    layers: Sequence[Layer]

    @classmethod
    def from_sorted(cls, symbols: pa.Array, columns: Sequence[np.ndarray]) -> Automaton:
        """Build a trie that counts all prefixes of sorted rows of labels (based on Daciuk et al., 2000).

        Each row reuses the path of the prefix it shares with the previous row and adds arcs only for its suffix.
        """
        n_rows = len(columns[0])
        is_new_prefix = np.arange(n_rows) == 0
        states = np.zeros(n_rows, np.int64)
        layers = []
        for labels in columns:
            is_new_prefix[1:] |= labels[1:] != labels[:-1]
            starts = np.flatnonzero(is_new_prefix)
            counts = np.diff(starts, append=n_rows)
            has_label = labels[starts] != END
            layers.append(
                Layer.branching(
                    states[starts[has_label]],
                    labels[starts[has_label]],
                    counts[has_label],
                )
            )
            states = np.repeat(np.cumsum(has_label) - 1, counts)
        return cls(symbols, layers)

    @classmethod
    def union(cls, automata: Sequence[Automaton]) -> Automaton:
        """Merge automata into a trie of summed counts. Each state represents the input states reached by one prefix."""
        symbols, codes = build_symbol_table(
            pa.concat_arrays([automaton.symbols for automaton in automata])
        )
        label_maps = np.split(
            codes,
            counts_to_offsets([len(automaton.symbols) for automaton in automata])[1:-1],
        )
        input_states = np.arange(len(automata))
        states = np.zeros(len(automata), np.int64)
        layers = []
        next_offsets = input_states
        for parts in zip(*(automaton.layers for automaton in automata)):
            offsets, next_offsets = next_offsets, counts_to_offsets(
                [part.targets.max(initial=0) + 1 for part in parts]
            )
            combined = Layer(
                np.concatenate(
                    [part.sources + offset for part, offset in zip(parts, offsets)]
                ),
                np.concatenate(
                    [
                        label_map[part.labels]
                        for part, label_map in zip(parts, label_maps)
                    ]
                ),
                np.concatenate([part.weights for part in parts]),
                np.concatenate(
                    [part.targets + offset for part, offset in zip(parts, next_offsets)]
                ),
            )
            state_idx, arcs = combined.leaving(input_states)
            keys, states = np.unique(
                states[state_idx] << 32 | combined.labels[arcs], return_inverse=True
            )
            weights = np.zeros(len(keys), np.int64)
            input_states = combined.targets[arcs]
            np.add.at(weights, states, combined.weights[arcs])
            layers.append(Layer.branching(keys >> 32, keys & 0xFFFFFFFF, weights))
        return cls(symbols, layers)

    @property
    def n_arcs(self) -> int:
        """Total number of arcs across all layers."""
        return sum(len(layer.labels) for layer in self.layers)

    def split(
        self, bounds: Sequence[tuple[bytes, ...]]
    ) -> Iterator[tuple[int, Automaton]]:
        """Range-partition a trie at sorted, full-length n-grams, yielding each non-empty partition's ID and automaton.

        A proper prefix of a bound is counted in the partition before that bound and has weight 0 in the one after it.
        """
        words = to_numpy(self.symbols)
        arc_idx = np.zeros(len(bounds), np.int64)
        on_path = np.ones(len(bounds), bool)
        starts, splits = [], []
        for depth, layer in enumerate(self.layers):
            bound_words = np.array([bound[depth] for bound in bounds], object)
            labels = np.searchsorted(words, bound_words)
            arc_idx, exists = layer.seek(arc_idx, labels * on_path)
            on_path = (
                on_path
                & exists
                & (np.searchsorted(words, bound_words, "right") > labels)
            )
            starts.append([0, *arc_idx])
            splits.append(
                [
                    0,
                    *(arc_idx + (on_path & (depth + 1 < len(self.layers)))),
                    len(layer.labels),
                ]
            )
        for partition_id in range(len(bounds) + 1):
            layers, state_offset = [], 0
            for layer, layer_starts, layer_splits in zip(self.layers, starts, splits):
                arcs = slice(layer_starts[partition_id], layer_splits[partition_id + 1])
                weights = layer.weights[arcs].copy()
                weights[: layer_splits[partition_id] - arcs.start] = 0
                layers.append(
                    Layer.branching(
                        layer.sources[arcs] - state_offset, layer.labels[arcs], weights
                    )
                )
                state_offset = arcs.start
            if any(layer.weights.any() for layer in layers):
                yield partition_id, Automaton(self.symbols, layers)

    def minimized(self) -> Automaton:
        """Merge states with identical outgoing arcs, from the last layer to the first, and drop unused symbols."""
        state_counts = [1, *(layer.targets.max(initial=0) + 1 for layer in self.layers)]
        state_map = np.zeros(state_counts.pop(), np.int64)
        layers = []
        for layer in reversed(self.layers):
            arcs = np.column_stack(
                [layer.labels, layer.weights, state_map[layer.targets]]
            )
            bytes_per_arc = arcs.shape[1] * arcs.itemsize
            offsets = counts_to_offsets(
                np.bincount(layer.sources, minlength=state_counts.pop())
            )
            signatures = to_binary_array(
                arcs.ravel().view(np.uint8), offsets * bytes_per_arc
            ).dictionary_encode()
            data, offsets = from_binary_array(signatures.dictionary)
            state_map = to_numpy(signatures.indices)
            sources = np.repeat(
                np.arange(len(offsets) - 1), np.diff(offsets) // bytes_per_arc
            )
            layers.insert(
                0, Layer(sources, *data.view(np.int64).reshape(-1, arcs.shape[1]).T)
            )
        used, labels = np.unique(
            np.concatenate([layer.labels for layer in layers]), return_inverse=True
        )
        labels = np.split(
            labels, counts_to_offsets([len(layer.labels) for layer in layers])[1:-1]
        )
        return Automaton(
            self.symbols.take(used),
            [replace(layer, labels=ids) for layer, ids in zip(layers, labels)],
        )

    def pruned(self, min_count: int) -> Automaton:
        """Return an automaton containing only the n-grams with a count of at least ``min_count``."""
        layers, live_states = [], np.zeros(0, np.int64)
        for layer in reversed(self.layers):
            weights = np.where(layer.weights >= min_count, layer.weights, 0)
            keep_mask = (weights > 0) | np.isin(layer.targets, live_states)
            live_states = layer.sources[keep_mask]
            layers.insert(
                0,
                Layer(
                    live_states,
                    layer.labels[keep_mask],
                    weights[keep_mask],
                    layer.targets[keep_mask],
                ),
            )
        return Automaton(self.symbols, layers)

    def compose(self, acceptor: Automaton) -> Automaton:
        """Return the counts of the n-grams also present in ``acceptor``, traversing both automata in lockstep."""
        label_map = to_numpy(
            pc.index_in(acceptor.symbols, self.symbols).fill_null(len(self.symbols))
        )
        acceptor_states = np.zeros(1, np.int64)
        states = np.zeros(1, np.int64)
        layers = []
        for acceptor_layer, layer in zip(acceptor.layers, self.layers):
            pair_idx, acceptor_arcs = acceptor_layer.leaving(acceptor_states)
            arcs, exists = layer.seek(
                states[pair_idx], label_map[acceptor_layer.labels[acceptor_arcs]]
            )
            acceptor_arcs = acceptor_arcs[exists]
            arcs = arcs[exists]
            weights = layer.weights[arcs] * (acceptor_layer.weights[acceptor_arcs] > 0)
            layers.append(
                Layer.branching(
                    pair_idx[exists], acceptor_layer.labels[acceptor_arcs], weights
                )
            )
            acceptor_states = acceptor_layer.targets[acceptor_arcs]
            states = layer.targets[arcs]
        return Automaton(acceptor.symbols, layers)

    def entries(self) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
        """For each length, yield the n-grams (one column per position) and their counts, skipping zero counts."""
        states, paths = np.zeros(1, np.int64), []
        for layer in self.layers:
            state_idx, arcs = layer.leaving(states)
            paths = [*(labels[state_idx] for labels in paths), layer.labels[arcs]]
            states, counts = layer.targets[arcs], layer.weights[arcs]
            yield [self.symbols.take(labels[counts > 0]) for labels in paths], counts[
                counts > 0
            ]

    def to_bytes(self) -> bytes:
        """Serialize as a header (array count, lengths and item sizes) and compressed arrays in the narrowest dtypes."""
        data, offsets = from_binary_array(self.symbols)
        arrays = [data, np.diff(offsets)]
        for layer in self.layers:
            arrays += [
                np.bincount(layer.sources),
                layer.labels,
                layer.weights,
                layer.targets,
            ]
        arrays = [
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in arrays
        ]
        header = [
            len(arrays),
            *(field for values in arrays for field in (len(values), values.itemsize)),
        ]
        return np.array(header, np.uint32).tobytes() + pa.compress(
            b"".join(arrays), "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Automaton:
        """Deserialize an automaton from the output of :meth:`to_bytes`."""
        header = np.frombuffer(
            serialized, np.uint32, 1 + 2 * np.frombuffer(serialized, np.uint32, 1)[0]
        )
        lengths, widths = header[1:].astype(np.int64).reshape(-1, 2).T
        offsets = counts_to_offsets(lengths * widths)
        body = pa.decompress(serialized[header.nbytes :], offsets[-1], "zstd")
        data, *arrays = (
            np.frombuffer(body, f"u{width}", n, pos)
            for n, width, pos in zip(lengths, widths, offsets)
        )
        symbol_lengths, *arrays = (values.astype(np.int64) for values in arrays)
        layers = [
            Layer(
                np.repeat(np.arange(len(arrays[i])), arrays[i]), *arrays[i + 1 : i + 4]
            )
            for i in range(0, len(arrays), 4)
        ]
        return cls(to_binary_array(data, counts_to_offsets(symbol_lengths)), layers)


def build_symbol_table(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct binary ``words`` sorted bytewise, and each input word's index in that table."""
    encoded = words.dictionary_encode()
    order = to_numpy(pc.sort_indices(encoded.dictionary))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[to_numpy(encoded.indices)]


def lexsort_rows(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sort rows of labels lexicographically by a packed key, which is dense-ranked as needed to avoid overflow."""
    keys = np.zeros(len(columns[0]), np.int64)
    for labels in columns:
        base = int(labels.max(initial=0)) + 1 - END
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + (labels - END)
    order = np.argsort(keys)
    return [labels[order] for labels in columns]
