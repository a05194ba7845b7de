"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax (Goodman 2001; Mikolov 2011).

Each outcome is a leaf in a class tree, and its probability is the product of one small softmax per ancestor class.
Each (context feature, class) pair hashes to one row of the weight table, which holds one weight per subclass.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import GOLDEN_RATIO, counts_to_offsets, mix64

BRANCHING_FACTOR = 8

# The bigram, the trigram, and the skip-gram that omits the previous word, keyed by lookback distances. Each value is
# the number of tree levels the template has weights for: a weak or sparse context says little about fine-grained
# classes, and would only add hash collisions there. The first template covers all levels.
FEATURE_TEMPLATES = {(1,): 64, (1, 2): 1, (2,): 2}

_BATCH_TOKENS = 4096
_PRIOR_EVENTS = 16
_RATE = 4.0
_ONES = np.ones(BRANCHING_FACTOR, np.float32)


class ClassTree(NamedTuple):
    """A softmax hierarchy. ``priors`` holds each class's subclass probabilities, and ``steps[level, leaf]`` each leaf's path.

    A step is encoded as ``class * BRANCHING_FACTOR + subclass``, or -1 at levels below the leaf.
    """

    priors: np.ndarray
    steps: np.ndarray

    @classmethod
    def over(cls, masses: np.ndarray) -> ClassTree:
        """Build a tree by recursively splitting the leaves into ranges of similar mass, so frequent leaves get short paths."""
        cum_mass = counts_to_offsets(masses)
        midpoints = (cum_mass[:-1] + cum_mass[1:]) / 2
        classes = [(0, len(masses), [])]
        priors = []
        paths = [[]] * len(masses)
        for class_id, (low, high, path) in enumerate(classes):
            edges = np.arange(low, high + 1)
            if high - low > BRANCHING_FACTOR:
                edges = np.unique(
                    np.searchsorted(
                        midpoints,
                        np.linspace(
                            cum_mass[low], cum_mass[high], BRANCHING_FACTOR + 1
                        ),
                    )
                )
            priors.append(
                np.pad(
                    np.diff(cum_mass[edges]) / (cum_mass[high] - cum_mass[low]),
                    (0, BRANCHING_FACTOR + 1 - len(edges)),
                )
            )
            for subclass, (start, end) in enumerate(zip(edges, edges[1:])):
                paths[start] = [*path, class_id * BRANCHING_FACTOR + subclass]
                if end - start > 1:
                    classes.append((start, end, paths[start]))
        return cls(
            np.array(priors, np.float32),
            np.array(list(itertools.zip_longest(*paths, fillvalue=-1))),
        )


class Tokens(NamedTuple):
    """Concatenated, dictionary-encoded texts. ``slots`` indexes into the dictionary's ``hashes`` and ``leaves``.

    Every text ends with the EOS index ``end``, which also pads the context at the start of the next text.
    """

    slots: np.ndarray
    hashes: np.ndarray
    leaves: np.ndarray
    end: int

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        """Return the feature hashes of the tokens at ``positions``, one row per template."""
        history, in_same_text = [], True
        for distance in range(1, max(map(max, FEATURE_TEMPLATES)) + 1):
            slots = self.slots.take(positions - distance, mode="wrap")
            in_same_text = in_same_text & (slots != self.end)
            history.append(self.hashes.take(slots) * in_same_text)
        features = np.repeat(
            np.arange(1, len(FEATURE_TEMPLATES) + 1, dtype=np.uint64)[:, None],
            len(positions),
            axis=1,
        )
        for feature, template in zip(features, FEATURE_TEMPLATES):
            for distance in template:
                feature *= GOLDEN_RATIO
                feature += history[distance - 1]
        return mix64(features).view(np.int64)


def log_probabilities(
    tree: ClassTree, weights: np.ndarray, tokens: Tokens
) -> np.ndarray:
    """Return the log10 probability of each token's leaf."""
    scores = np.empty(len(tokens.slots))
    for start in range(0, len(scores), _BATCH_TOKENS):
        positions = np.arange(start, min(start + _BATCH_TOKENS, len(scores)))
        token_indices, _, odds, targets = _forward(tree, weights, tokens, positions)
        scores[positions] = np.bincount(
            token_indices, np.log(odds.take(targets) / (odds @ _ONES))
        )
    return scores / np.log(10)


def learn(
    tree: ClassTree, weights: np.ndarray, event_counts: np.ndarray, tokens: Tokens
) -> None:
    """Run one epoch of mini-batch gradient ascent on the likelihood, updating the parameters in place.

    ``event_counts`` tracks the training events for each weight row, and the row's learning rate is inversely
    proportional to it. Batches are strided across all texts so that no single document dominates one.
    """
    n_batches = -(-len(tokens.slots) // _BATCH_TOKENS)
    # View the weights as complex numbers to update two per addition.
    weight_pairs = weights.view(np.complex64).T
    for batch in range(n_batches):
        _, rows, odds, targets = _forward(
            tree, weights, tokens, np.arange(batch, len(tokens.slots), n_batches)
        )
        gradient = scale_rows(odds, -1 / (odds @ _ONES))
        gradient.ravel()[targets] += 1
        for row_indices in rows:
            np.add.at(event_counts, row_indices, event_counts.dtype.type(1))
            update = scale_rows(
                gradient[: len(row_indices)], _RATE / event_counts.take(row_indices)
            )
            for weight_pair, update_pair in zip(
                weight_pairs, update.view(np.complex64).T
            ):
                np.add.at(weight_pair, row_indices, update_pair)


def init_parameters(table_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial weights and event counts, which define a model that ignores context."""
    return np.zeros((1 << table_bits, BRANCHING_FACTOR), np.float32), np.full(
        1 << table_bits, float(_PRIOR_EVENTS)
    )


def scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor in single precision. NumPy broadcasting is slower than einsum for rows this short."""
    return np.einsum("ij,i->ij", rows, factors.astype(np.float32, copy=False))


def _forward(
    tree: ClassTree, weights: np.ndarray, tokens: Tokens, positions: np.ndarray
) -> tuple:
    """Return token indices, weight rows, subclass odds and flat target indices into the odds for all path steps, by level."""
    paths = tree.steps.take(tokens.leaves.take(tokens.slots.take(positions)), axis=1)
    step_indices = np.flatnonzero(paths >= 0)
    steps = paths.take(step_indices)
    token_indices = step_indices - step_indices // len(positions) * len(positions)
    classes = steps // BRANCHING_FACTOR
    cutoffs = np.searchsorted(
        step_indices, [levels * len(positions) for levels in FEATURE_TEMPLATES.values()]
    )
    features = zip(tokens.contexts(positions), cutoffs)
    rows = [
        (context.take(token_indices[:cutoff]) + classes[:cutoff]) & (len(weights) - 1)
        for context, cutoff in features
    ]
    odds = weights.take(rows[0], axis=0)
    for row_indices in rows[1:]:
        odds[: len(row_indices)] += weights.take(row_indices, axis=0)
    np.exp(odds, out=odds)
    odds *= tree.priors.take(classes, axis=0)
    return (
        token_indices,
        rows,
        odds,
        steps + (np.arange(len(steps)) - classes) * BRANCHING_FACTOR,
    )
