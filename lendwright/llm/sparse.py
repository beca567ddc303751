"""Sparse feature vectors for the linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)

VECTOR_TYPE = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.Array | pa.ChunkedArray) -> SparseRows:
        entries = pc.list_flatten(vectors)
        fields = (
            pc.struct_field(entries, name).to_numpy() for name in ("feature", "value")
        )
        return cls(
            lengths_to_offsets(pc.list_value_length(vectors).to_numpy()), *fields
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array matching `VECTOR_TYPE`."""
        features = self.features.astype(np.int32)
        values = self.values.astype(np.float32)
        return to_list_array(
            to_struct_array(feature=features, value=values), self.offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.features[entries], self.values[entries]

    def restricted_to(self, features: np.ndarray, num_features: int) -> SparseRows:
        """Select a subset of the features, reindexed by their position in `features`."""
        index_map = np.full(num_features, -1, np.int32)
        index_map[features] = np.arange(len(features))
        indices = index_map[self.features]
        mask = indices >= 0
        return SparseRows(
            lengths_to_offsets(row_sums(mask, self.offsets)),
            indices[mask],
            self.values[mask],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return row_sums(weights[self.features] * self.values, self.offsets)

    def transposed(self, num_features: int) -> SparseRows:
        """Return the transpose, with one row per feature listing the rows that contain it."""
        order = np.argsort(self.features, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.features, minlength=num_features))
        return SparseRows(
            offsets, offsets_to_row_indices(self.offsets)[order], self.values[order]
        )
