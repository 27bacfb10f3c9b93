"""Whitens embedding vectors: uncorrelated components of variance one, the strongest first.

Two passes over the vectors give their sums and their covariance, which is
small (dimensions squared) however many vectors there are. Its leading
eigenvectors come from :mod:`vidstar.llm.spectral` and are broadcast; a third
pass measures how far the result is from white, a fourth one returns it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.llm.spectral import EPS, leading_components
from vidstar.llm.store import settled

COMPONENTS = 8
#: Entries are held in steps of 1/1024, above an offset that makes usual ones positive.
STEPS, OFFSET = 1024, 100_000
#: Steps that doubles and longs both hold exactly.
LARGEST = 2.0**52


class Fit(NamedTuple):
    """Number of vectors, and for each dimension their sum."""

    n: int
    sums: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n


def _integers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors of ``size`` entries, and those vectors in integer steps."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == size)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64())
    steps = np.floor(STEPS * entries.to_numpy(zero_copy_only=False).reshape(-1, size))
    usable = (np.abs(steps) < LARGEST).all(axis=1)  # false for NaN, which also stands for NULL
    return rows[usable], steps[usable].astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of the usable vectors of each length."""
    numbers, sums = defaultdict(int), defaultdict(int)
    for batch in batches:
        column = batch.column(0)
        for size in pc.unique(pc.list_value_length(column)).drop_null().to_pylist():
            if size:
                _, vectors = _integers(column, size)
                numbers[size] += len(vectors)
                sums[size] = sums[size] + vectors.sum(axis=0)
    found = [size for size in numbers if numbers[size]]
    yield pa.RecordBatch.from_pydict({
        "size": pa.array(found, pa.int32()), "n": pa.array([numbers[s] for s in found], pa.int64()),
        "sums": pa.array([sums[s] for s in found], pa.list_(pa.int64())),
    })


def fit(vectors: DataFrame) -> Fit | None:
    """Number and sums of the vectors of the most frequent length (of several, the greatest); None without any."""
    parts = settled(vectors.mapInArrow(_sums, "size int, n long, sums array<long>"), "vector-sums")
    sizes = parts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    if not sizes:
        return None
    size, n = sizes[0]
    totals = parts.where(F.col("size") == size).select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part"))
    return Fit(n, np.array([total for _, total in sorted(totals.collect())], np.int64))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the arrays of each row number."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            totals[row] = totals.get(row, 0) + part.values.to_numpy()
    yield pa.RecordBatch.from_pydict({
        "row": pa.array(list(totals), pa.int32()), "total": pa.array(list(totals.values()), pa.list_(pa.float64())),
    })


def covariance(vectors: DataFrame, fitted: Fit, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance (divisor n) of what ``project`` makes of the centred vectors, ``size`` entries each.

    Every task sends its sum of products once, row by row, so no task adds up more than some rows of each.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = project(fitted.centred(_integers(batch.column(0), len(fitted.sums))[1]))
            total += values.T @ values
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size), pa.int32()), "total": pa.array(list(total), pa.list_(pa.float64()))})

    kind = "row int, total array<double>"
    rows = vectors.mapInArrow(products, kind).repartition("row").mapInArrow(_add_up, kind).collect()
    return np.array([total for _, total in sorted(rows)]).reshape(size, size) / fitted.n


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component.

    Columns: the key, ``component`` from 1, ``n`` vectors in all, ``deviation``
    (sum over the dimensions of ``(n * x - sum of x)`` squared, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest entry of the result's covariance minus the
    identity).

    Vectors that are NULL, empty or of another length than most, or hold NULL,
    NaN or infinite entries (or entries beyond 2^42), are left out. Repeated rows and repeated or NULL
    keys count as often as they stand there. ``whitened`` is NULL for components
    without variance, ``deviation`` where it exceeds a long. Other columns
    are ignored; an empty table gives an empty result.
    """
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    vectors, spark = rows.select("vector"), df.sparkSession
    fitted = fit(vectors)
    if fitted is None:
        return df.select(key).limit(0).selectExpr("*", *(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in columns.split(", ")))
    size = len(fitted.sums)
    spread = covariance(vectors, fitted, lambda centred: centred, size)
    values, axes = leading_components(spread, components)
    total = np.trace(spread)
    flat = values <= size * EPS * total
    axes = axes / np.sqrt(np.where(flat, np.inf, values))
    white = covariance(vectors, fitted, lambda centred: centred @ axes, len(values)) - np.diag(np.where(flat, 0.0, 1.0))
    error = float(np.abs(white).max())
    explained = np.where(flat, 0.0, values) / (total or 1.0)
    shared = spark.sparkContext.broadcast((fitted, axes, explained, flat))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, axes, explained, flat = shared.value
        for batch in batches:
            chosen, vectors = _integers(batch.column(1), len(fitted.sums))
            if not len(chosen):
                continue
            apart = fitted.n * vectors - fitted.sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) > 2.0**63 * (1 - 1e-9)
            count, each = len(chosen), len(explained)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(chosen, each))),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), count)),
                pa.array(np.full(count * each, fitted.n)),
                pa.array(np.repeat((apart**2).sum(axis=1), each), mask=np.repeat(too_large, each)),
                pa.array((fitted.centred(vectors) @ axes).ravel(), mask=np.tile(flat, count)),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(count * each, error)),
            ], [key, *(c.split()[0] for c in columns.split(", "))])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(project, f"`{key}` {kind}, {columns}")
