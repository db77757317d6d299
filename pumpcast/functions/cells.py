"""Helpers for sheet rows stored as a sparse map from column index to cell value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_dense_cells(cells: Column) -> Column:
    """Convert a cell map to an array from column A, with null for blanks. Keys must be sorted."""
    indices = F.map_keys(cells)
    values = F.map_values(cells)
    prev_indices = F.slice(F.array_prepend(indices, -1), 1, F.size(cells))
    gaps = F.zip_with(
        indices, prev_indices, lambda index, prev_index: index - prev_index - 1
    )

    def prepend_nulls(gap: Column, value: Column) -> Column:
        return F.array_append(F.array_repeat(F.lit(None).cast("string"), gap), value)

    is_dense = F.array_max(indices) < F.size(cells)
    return F.when(is_dense, values).otherwise(
        F.flatten(F.zip_with(gaps, values, prepend_nulls))
    )
