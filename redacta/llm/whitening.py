"""Whitening of embeddings, with a covariance from sums of squares alone.

Components are scaled to whole numbers, so all sums are exact.  The variance of the sum of
two dimensions is that of each and twice their covariance; so the squares of every
dimension and of every pair's sum, centred and added up, hold the whole covariance matrix.
Tasks add up squares of their batches, Spark adds the batches, and only the matrix, whose size is
that of the vectors squared, reaches the driver for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import stored

#: A component c becomes the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Components with a smaller share of the whole variance are noise of the arithmetic.
LEAST_VARIANCE = 1e-13
LONG = 2 ** 63


class Whitening(NamedTuple):
    """Fitted to ``count`` different vectors: exact sums per dimension, and per component its direction (a column), variance and share."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers less ``OFFSET`` in the fewest bytes that hold them all; equal vectors give equal bytes."""
    size = next(s for s in (1, 2, 4, 8) if s == 8 or (values.min() >= -(1 << 8 * s - 1) and values.max() < 1 << 8 * s - 1))
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Packed vectors as rows of whole numbers less ``OFFSET``."""
    packed = column.to_pylist()
    out = np.empty((len(packed), width), np.int64)
    for i, p in enumerate(packed):
        out[i] = np.frombuffer(p, f"<i{p[0]}", offset=1)
    return out


def whole_numbers(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, width, x`` of vectors without null or non-finite components; empty vectors and components beyond a long go too."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends, flat = np.asarray(lists.offsets), lists.values
            values = np.floor(np.asarray(flat.cast(pa.float64()).fill_null(float("nan"))) * SCALE)
            good, ids, widths, xs = np.abs(values) < LONG // 2, [], [], []
            for i, name in enumerate(batch.column(0).to_pylist()):
                start, end = ends[i], ends[i + 1]
                if lists[i].is_valid and end > start and good[start:end].all():
                    ids.append(name)
                    widths.append(end - start)
                    xs.append(_packed(values[start:end].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(widths, pa.int32()), pa.array(xs, pa.binary())], names=["vec_id", "width", "x"])

    return vectors.select(F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")).mapInArrow(convert, "vec_id bigint, width int, x binary")


def _added(fit: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of the whole numbers that ``terms`` makes of a batch and adds up."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(_matrix(batch.column(0), width)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(str, total), pa.string())], names=["at", "part"])

    sums = fit.select("x").mapInArrow(add, "at int, part string").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    return [int(r["total"]) for r in sorted(sums.collect())]


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """``x``, as Python's unbounded numbers if sums of ``factor`` squares of it could pass a long."""
    return x if int(np.abs(x).max(initial=0)) ** 2 * factor < LONG else x.astype(object)


def fit_whitening(fit: DataFrame, width: int, components: int = 16) -> Whitening | None:
    """Fit to the different packed vectors in ``fit`` (stored, column ``x``); None if there is no vector.

    Every covariance divides by the number of vectors.  Components without variance are left out.
    """
    count = fit.count()
    if not count:
        return None
    sums = _added(fit, width, lambda x: _exact(x, len(x)).sum(axis=0))
    # Whole numbers next to the means centre the values; what is left of the means is taken off exactly.
    centres = np.array([(2 * s + count) // (2 * count) for s in sums], np.int64)
    rest = [s - count * int(c) for s, c in zip(sums, centres)]
    first, second = np.triu_indices(width)

    def squares(x: np.ndarray) -> np.ndarray:
        x = _exact(x - centres, 4 * len(x))
        # Row i: the dimension itself, then its sum with each later one.
        return np.concatenate([np.concatenate([(x[:, i:i + 1] ** 2).sum(axis=0), ((x[:, i:i + 1] + x[:, i + 1:]) ** 2).sum(axis=0)]) for i in range(width)])

    spread = [count * q - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for q, i, j in zip(_added(fit, width, squares), first.tolist(), second.tolist())]
    own = {i: v for v, i, j in zip(spread, first.tolist(), second.tolist()) if i == j}
    matrix = np.zeros((width, width))
    for v, i, j in zip(spread, first.tolist(), second.tolist()):
        matrix[i, j] = matrix[j, i] = float(Fraction(v if i == j else v - own[i] - own[j], (1 if i == j else 2) * count ** 2))
    values, vectors = np.linalg.eigh(matrix)
    total = float(Fraction(sum(own.values()), count ** 2))
    best = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_VARIANCE * total]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(width)])  # the largest part of each direction is positive
    return Whitening(count, [s + count * OFFSET for s in sums], (vectors * signs)[:, best], values[best], values[best] / total if best else values[best])


def _projected(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred, projected and scaled rows; the means' whole parts are taken off exactly."""
    means = [Fraction(s, model.count) - OFFSET for s in model.sums]
    whole = np.array([m.numerator // m.denominator for m in means], np.int64)
    rest = np.array([float(m - int(w)) for m, w in zip(means, whole)])
    return ((x - whole).astype(float) - rest) @ model.directions / np.sqrt(model.variances)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured over all of them."""
    width, size = len(model.sums), len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            w = _projected(_matrix(batch.column(0), width), model)
            total += np.concatenate([w.sum(axis=0)[None], w.T @ w])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "part"])

    sums = fit.select("x").mapInArrow(products, "at int, part double").groupBy("at").agg(F.sum("part").alias("total"))
    found = np.array([r["total"] for r in sorted(sums.collect())]).reshape(size + 1, size) / model.count
    return float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(size)).max(initial=0))


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    The fit counts each different vector once (``n`` of them).  ``deviation`` is the exact sum over dimensions of
    (n * x - S) squared, with S the sum of x over the fit, and null where that passes a long.  Vectors that are
    null, empty or hold null or non-finite components have no rows, nor have those of another length than most
    (of equally common lengths, the greatest counts).  Repeated ids and vectors keep a row each.  There are fewer
    components if the vectors vary in fewer directions, none if all are equal.
    """
    spark = vectors.sparkSession
    rows = stored(whole_numbers(vectors, id_col, vector_col), "whole-numbers")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    common = rows.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    width = common["width"]
    rows = rows.where(F.col("width") == width)
    fit = stored(rows.select("x").distinct(), "fit")
    model = fit_whitening(fit, width, components)
    error = identity_error(fit, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n = len(model.variances), model.count
        sums = np.array([s - n * OFFSET for s in model.sums], object)
        for batch in batches:
            if not batch.num_rows or not size:
                continue
            x = _matrix(batch.column(1), width)
            bound = n * int(np.abs(x).max()) + max(abs(s) for s in sums)
            exact = bound ** 2 * width < LONG
            away = x * n - sums.astype(np.int64) if exact else x.astype(object) * n - sums
            deviation = [int(d) if d < LONG else None for d in (away ** 2).sum(axis=1)]
            each = pa.array(np.repeat(np.arange(len(x)), size))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * size, n, np.int64)), pa.array(deviation, pa.int64()).take(each), pa.array(_projected(x, model).ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(x) * size, error))], names=[c.split()[0] for c in schema.split(", ")])

    return rows.select("vec_id", "x").mapInArrow(project, schema)
