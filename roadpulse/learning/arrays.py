"""Convert Arrow list columns to rectangular NumPy arrays for vectorized processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A column of variable-length numeric lists; null doubles become NaN."""

    values: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array) -> "Ragged":
        """Create a ragged array from an Arrow list column, which must not contain null lists."""
        sizes = list_array.value_lengths().to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes), sizes
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.ends[index] - self.sizes[index] : self.ends[index]]

    def stack(self, row_indices: np.ndarray) -> np.ndarray:
        """Stack the lists at ``row_indices`` into a matrix. They must have equal lengths."""
        return np.stack([self[index] for index in row_indices])


def batch_by_shape(
    shapes: np.ndarray, get_batch_size: Callable[[np.ndarray], int]
) -> Iterator[np.ndarray]:
    """Group row indices by shape and yield them in batches of up to ``get_batch_size(shape)``."""
    unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
    for shape_id, shape in enumerate(unique_shapes):
        row_indices = np.flatnonzero(shape_ids.ravel() == shape_id)
        batch_size = max(get_batch_size(shape), 1)
        for start in range(0, len(row_indices), batch_size):
            yield row_indices[start : start + batch_size]
