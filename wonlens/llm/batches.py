"""Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a slice, about; more only where its first text is longer.
SLICE = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: int | str = 1, most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in slices whose texts hold less than ``most`` bytes beside the first one.

    Work on a slice then takes memory by the size of its texts, not by their
    number. Nothing is copied.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64) + 64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)
