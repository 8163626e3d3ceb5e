"""Views of Arrow list columns as NumPy matrices and back, for the numeric steps inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The non-null lists of a column, all equally long, as the rows of a float64 matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy().astype(np.float64, copy=False)
    n_rows = len(lists) - lists.null_count
    return values.reshape(n_rows, len(values) // max(n_rows, 1))


def to_list_array(
    values: pa.Array | np.ndarray, n_rows: int, present: np.ndarray | None = None
) -> pa.Array:
    """Flat `values` cut evenly over `n_rows` lists. Rows that are not `present` are null and get none."""
    present = np.ones(n_rows, bool) if present is None else present
    offsets = np.append(0, np.cumsum(present)) * (len(values) // max(present.sum(), 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(~present)
    )


def not_null_mask(column: pa.Array) -> np.ndarray:
    """Which rows of a column are not null."""
    return column.is_valid().to_numpy(zero_copy_only=False)
