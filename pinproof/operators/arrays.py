"""NumPy helpers for code that runs inside tasks."""

import numpy as np


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every ``(i, value)`` with ``starts[i] <= value < stops[i]``, as two arrays."""
    lengths = np.maximum(stops - starts, 0)
    index = np.repeat(np.arange(len(starts)), lengths)
    return (
        index,
        starts[index] + np.arange(len(index)) - (np.cumsum(lengths) - lengths)[index],
    )


def component_labels(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the lowest node that the given pairs connect it with."""
    labels = np.arange(size)
    while not np.array_equal(a := labels[first], b := labels[second]):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shortcut := labels[labels], labels):
            labels = shortcut
    return labels


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """A mask of the places where a run of equal values in all ``keys`` begins."""
    starts = np.ones(len(keys[0]), dtype=bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def run_ends(*keys: np.ndarray) -> np.ndarray:
    """A mask of the places where such a run ends."""
    return np.roll(run_starts(*keys), -1)
