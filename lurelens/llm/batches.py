"""Apply vectorized kernels to a text column in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.arrays import run_offsets

# Bytes of text per chunk, sized so that intermediate arrays fit in the CPU cache.
PIECE_BYTES = 1 << 20


def iter_batch_slices(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of roughly ``size`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(end_offsets // size).tolist())
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. Nulls are passed to the kernel as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk].fill_null("")) for chunk in iter_batch_slices(texts)]
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call into every filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text)


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definition, so the class need not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lists_by_owner(owner: np.ndarray, owners: int, items: pa.Array) -> pa.ListArray:
    """Group ``items`` into a list array of ``owners`` rows. ``owner`` is each item's row index and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(owners + 1)).astype(np.int32), items
    )
