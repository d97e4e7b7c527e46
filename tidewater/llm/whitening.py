"""Whitening of embeddings, with exact sums from bit planes.

The scatter matrix needs the products of every two dimensions, summed over all vectors.  Components
are whole numbers, so each dimension of a block of vectors, less its smallest value there, is cut
into bit planes: one bit of every vector, packed into words of 64.  Two planes have as many ones in
common as the ones in the AND of their words, and these counts, weighted by the planes' places, add
up to the exact sum of products.  Tasks send one row for each pair of dimensions.

The sums are centred as whole numbers before anything is rounded, and only then does ``eigh`` find
the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_search import scaled_vectors
from tidewater.session import materialize, read_table

BLOCK = 4096
#: Row of a sum: products of dimensions i and j; the values of i where j is -1; the vectors where both are.
_SUM = "width int, i int, j int, total decimal(38,0)"
_RESULT = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products ``x.T @ x`` of whole numbers, from counts of shared bits."""
    n, width = x.shape
    low = x.min(axis=0)
    # Differences of two longs fit in 64 bits without sign.
    shifted = x.view(np.uint64) - low.view(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    words = -(-n // 64)
    planes = np.zeros((width, bits, words * 8), dtype=np.uint8)
    for b in range(bits):
        plane = ((shifted >> np.uint64(b)) & np.uint64(1)).astype(np.uint8)
        planes[:, b, : -(-n // 8)] = np.packbits(plane, axis=0).T
    packed = planes.view(np.uint64)
    # Python's own numbers where a long may not hold a sum.
    kind = np.int64 if 2 * bits + n.bit_length() < 62 else object
    place = np.array([1 << b for b in range(bits)], dtype=kind)
    sums = np.zeros((width, width), dtype=object)
    for i in range(width):
        for b in range(bits):
            ones = np.bitwise_count(packed[i:] & packed[i, b]).sum(axis=2, dtype=np.int64)
            sums[i, i:] += (ones.astype(kind) @ place).astype(object) << b
    sums += np.triu(sums, 1).T
    base = low.astype(object)
    values = (np.bitwise_count(packed).sum(axis=2, dtype=np.int64).astype(kind) @ place).astype(object)
    return sums + np.outer(base, values) + np.outer(values, base) + n * np.outer(base, base)


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products, of values and of vectors over a task's rows, for each length of vector."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        widths = np.diff(batch.column(0).offsets.to_numpy())
        for width in np.unique(widths).tolist():
            x = _flat(batch.column(0).filter(pa.array(widths == width)))
            for at in range(0, len(x), BLOCK):
                # A dimension of ones makes the sums of values and the count products as well.
                part = np.column_stack([x[at : at + BLOCK], np.ones(len(x[at : at + BLOCK]), np.int64)])
                totals[width] = totals.get(width, 0) + products(np.ascontiguousarray(part))
    for width, total in totals.items():
        i, j = np.triu_indices(width + 1)
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        places = [np.where(k == width, -1, k).astype(np.int32) for k in (i, j)]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), width, np.int32)), *map(pa.array, places), values], names=["width", "i", "j", "total"])


class Whitening(NamedTuple):
    """What maps a vector of whole numbers to its components."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(totals: dict[tuple[int, int], int], width: int, components: int) -> Whitening:
    """Components with the greatest variance, from the sums over ``n`` vectors."""
    n, sums = totals[-1, -1], [totals[i, -1] for i in range(width)]
    centred = np.empty((width, width), dtype=object)
    for i in range(width):
        for j in range(i, width):
            centred[i, j] = centred[j, i] = n * totals[i, j] - sums[i] * sums[j]
    covariance = np.array([[c / (n * n) for c in row] for row in centred.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    # A direction without variance can't be scaled to 1; it is no component.
    kept = [k for k in range(width - 1, -1, -1) if values[k] > 1e-12 * trace][:components]
    directions = vectors[:, kept] / np.sqrt(values[kept])
    error = np.abs(directions.T @ covariance @ directions - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, sums, directions, values[kept] / trace if kept else values[:0], float(error))


def _whitened(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.directions.shape[1]
        bound = max(map(abs, model.sums))
        for batch in batches:
            if not len(batch):
                continue
            x = _flat(batch.column(1))
            most = model.n * int(max(abs(int(x.min())), abs(int(x.max())))) + bound
            fits = x.shape[1] * most**2 < 2**63
            apart = x.astype(np.int64 if fits else object) * model.n - np.array(model.sums, dtype=np.int64 if fits else object)
            deviation = (apart * apart).sum(axis=1)
            if not fits and max(deviation) >= 2**63:
                raise OverflowError("a deviation doesn't fit in a long")
            scores = (apart / model.n).astype(np.float64) @ model.directions
            rows = len(x)
            columns = [
                np.repeat(batch.column(0).to_numpy(zero_copy_only=False), k), np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                np.full(rows * k, model.n), np.repeat(deviation.astype(np.int64), k), scores.ravel(),
                np.tile(model.explained, rows), np.full(rows * k, model.identity_error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _RESULT.split(", ")])

    return run


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Components of ``vectors(vec_id, v)``, whole numbers as :func:`scaled_vectors` gives them.

    Each different vector counts once for the fit.  Returns, for each row and component: ``vec_id,
    component`` (from 1, by falling variance), ``n`` (vectors of the fit), ``deviation`` (summed
    squares of ``n * x - sum``), ``whitened`` (mean 0 and variance 1 over the fit), ``explained``
    (share of the variance) and ``identity_error`` (how far the covariance of the whitened values is
    from the identity).

    Vectors must have one length; those of any other length than the most common one (the longest
    of equally common ones) take no part.  Directions without variance are no components, so
    equal vectors, a single one or an empty table give no rows.
    """
    spark = vectors.sparkSession
    partial = vectors.select("v").distinct().mapInArrow(_sums, _SUM)
    sums = materialize(partial.groupBy("width", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")), "whitening-sums")
    common = sums.where("i = -1 and j = -1").orderBy(F.col("total").desc(), F.col("width").desc()).first()
    if common is None:
        return spark.createDataFrame([], _RESULT)
    # One row for each pair of dimensions.
    found = {(r.i, r.j): int(r.total) for r in sums.where(F.col("width") == common.width).collect()}
    model = fit(found, common.width, components)
    return vectors.where(F.size("v") == common.width).select("vec_id", "v").mapInArrow(_whitened(model), _RESULT)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four whitened components of every vector in ``embeddings``."""
    return whiten(scaled_vectors(read_table(spark, tables_dir, "embeddings"), 256))
