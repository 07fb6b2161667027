"""Fitted regression tree ensembles and vectorized tree traversal."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PATHS_PER_BATCH = 1 << 17
_SMALL_THRESHOLD_COUNT = 8


class Forest(NamedTuple):
    """An ensemble of equal-depth trees whose leaf values sum to the prediction. Each array has one row per tree.

    Node ``i`` routes a row to node ``2i + 2`` if its input ``features[i]`` exceeds ``thresholds[i]``, and to node
    ``2i + 1`` otherwise. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> "Forest":
        shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(shape, np.int32),
            np.full(shape, np.inf),
            np.zeros((n_trees, 2**depth)),
        )

    @property
    def n_trees(self) -> int:
        return len(self.values)

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row of ``inputs``. Leaves are numbered left to right.

        The rows at each node are stored as a bitmask, so traversing a level takes only a few bitwise operations.
        """
        split_ids, split_masks = self._outcomes(inputs)
        batch_size = max(min(_PATHS_PER_BATCH // max(len(inputs), 1), self.n_trees), 1)
        # Order all left children before all right children, so a left child can reuse its parent's buffer slot.
        node_masks = np.empty(
            (2**self.depth, batch_size, split_masks.shape[1]), np.uint8
        )
        levels = [np.zeros(1, int)]
        while len(levels) < self.depth:
            levels.append(np.concatenate([2 * levels[-1] + 1, 2 * levels[-1] + 2]))
        for batch in (
            split_ids[start : start + batch_size]
            for start in range(0, self.n_trees, batch_size)
        ):
            leaf_indices = np.zeros(
                (len(batch), len(inputs)), np.min_scalar_type(2**self.depth - 1)
            )
            node_masks = node_masks[:, : len(batch)]
            node_masks[0] = 0xFF
            for nodes in levels:
                left = node_masks[: len(nodes)]
                right = node_masks[len(nodes) : 2 * len(nodes)]
                split_masks.take(batch.T[nodes], axis=0, out=right, mode="clip")
                right &= left
                leaf_indices += leaf_indices
                leaf_indices += np.unpackbits(
                    np.bitwise_or.reduce(right), axis=1, count=len(inputs)
                )
                if nodes is not levels[-1]:
                    left ^= right
            yield from leaf_indices

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Sum the leaf values one tree at a time, so a row's prediction does not depend on the rest of its batch."""
        predictions = np.zeros(len(inputs))
        for leaf_values, leaf_indices in zip(self.values, self.leaves(inputs)):
            predictions += leaf_values.take(leaf_indices, mode="clip")
        return predictions

    def _outcomes(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split ID and, for each distinct split, a bitmask of the rows that go right."""
        thresholds, threshold_ids = np.unique(self.thresholds, return_inverse=True)
        splits, split_ids = np.unique(
            threshold_ids * inputs.shape[1] + self.features, return_inverse=True
        )
        threshold_ids, features = np.divmod(splits, inputs.shape[1])
        columns = np.ascontiguousarray(inputs.T)
        split_masks = np.empty((len(splits), (len(inputs) + 7) // 8), np.uint8)
        for feature in np.unique(features):
            (feature_splits,) = (features == feature).nonzero()
            split_masks[feature_splits] = _threshold_bitmasks(
                columns[feature], thresholds[threshold_ids[feature_splits]]
            )
        return split_ids, split_masks


def _threshold_bitmasks(column: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a packed bitmask of ``column > threshold`` for each threshold.

    Binned (uint8) columns with many thresholds are compared against all of them at once, one bit position at a time.
    """
    if not (
        column.dtype == thresholds.dtype == np.uint8
        and len(thresholds) > _SMALL_THRESHOLD_COUNT
    ):
        return np.array([np.packbits(column > threshold) for threshold in thresholds])
    n_bits = int(column.max(initial=thresholds.max())).bit_length()
    masks = np.zeros((2**n_bits, (len(column) + 7) // 8), np.uint8)
    for bit_value in (2**bit for bit in range(n_bits)):
        is_set = np.packbits(column & bit_value)
        np.bitwise_and(masks[:bit_value], is_set, out=masks[bit_value : 2 * bit_value])
        masks[:bit_value] |= is_set
    return masks[thresholds]
