"""Embedding columns: which vectors count, and how they travel between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not NULL, empty or zero, all components finite."""
    x = F.col(column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def matrix(lists: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def runs(rows: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Rows of equal ``key`` from batches sorted by it, in pieces of at most ``most`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in rows:
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and held[0][key][0] != batch[key][a]:
                yield pa.Table.from_batches(held)
                held = []
            while b - a:
                room = most - sum(x.num_rows for x in held)
                held.append(batch.slice(a, min(room, b - a)))
                a += held[-1].num_rows
                if sum(x.num_rows for x in held) == most:
                    yield pa.Table.from_batches(held)
                    held = []
    if held:
        yield pa.Table.from_batches(held)
