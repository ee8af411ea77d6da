"""Whitening of embeddings: uncorrelated components of unit variance.

Many embeddings are copies. Equal vectors are grouped once, with their number; everything
after that works on distinct vectors, weighted by their copies or by one:

1. exact sums of every dimension, then products of the centred vectors, added up per task
   and in Spark, so only one matrix of dimensions by dimensions reaches the driver;
2. its eigenvectors, which give the components;
3. each distinct vector is projected once and joined back to the rows that hold it.

Entries are rounded down to 1/1024 and shifted to whole numbers, which makes equal vectors
equal and sums exact.

Defined cases: rows whose vector is null, or holds null, NaN, infinite or unusably large
entries (2^50 and more), are left out, and so are vectors of another length than most; a null
id is kept; components without variance are left out, so equal vectors alone give no rows; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written

STEPS, SHIFT = 1024, 100_000
TOO_LARGE = 2.0**50
FREQUENT = 1000  #: vectors with more than this part of all rows are joined apart: so many at most
RESULT_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Fit(NamedTuple):
    """What whitening needs: size and sums of the fit list, directions over their deviation, variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def whole_vectors(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable rows as ``vec_id`` and ``x``, the vector in whole steps."""
    entries = F.col(vector_column).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    return embeddings.where(usable).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def add_dimensions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted sum of each dimension over a task's vectors."""
    total = None
    for batch in batches:
        if batch.num_rows:
            here = batch.column("weight").to_numpy() @ _matrix(batch, "x")
            total = here if total is None else total + here
    if total is not None:
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "total": total})


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors in ``column``, each counted ``weight`` times."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch, column) - mean
                total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total[i, j]})

    parts = vectors.select("weight", column).mapInArrow(products, "i long, j long, total double")
    found = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((len(mean), len(mean)))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["total"] / n
    return out


def fit_whitening(distinct: DataFrame, components: int) -> Fit | None:
    """The strongest components of distinct vectors ``x`` with their ``weight``; None without any variance."""
    parts = distinct.select("weight", "x").mapInArrow(add_dimensions, "i long, total long")
    rows = parts.groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()
    if not rows:
        return None
    sums, n = np.array([row.total for row in rows]), distinct.agg(F.sum("weight")).first()[0]
    found = covariance(distinct, "x", sums / n, n)
    variances, directions = np.linalg.eigh(found)
    strongest = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * np.trace(found)]
    if not strongest:
        return None
    return Fit(n, sums, directions[:, strongest] / np.sqrt(variances[strongest]), variances[strongest] / np.trace(found))


def project(distinct: DataFrame, fit: Fit) -> DataFrame:
    """Add each distinct vector's components and its exact squared distance from the mean, times n^2.

    A distance that does not fit a long is NULL.
    """

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, "x")
            whitened = (x - fit.sums / fit.n) @ fit.directions
            apart = fit.n * x - fit.sums
            too_far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            ends = np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "x": batch.column("x"), "weight": batch.column("weight"), "copies": batch.column("copies"),
                "deviation": pa.array((apart**2).sum(axis=1), mask=too_far),
                "whitened": pa.ListArray.from_arrays(ends, np.ascontiguousarray(whitened).ravel())})

    return distinct.mapInArrow(projected, "x array<long>, weight long, copies long, deviation long, whitened array<double>")


def whiten(
    embeddings: DataFrame, components: int = 8, count_copies: bool = True, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Up to ``components`` whitened components of every row, strongest first.

    ``n`` is the number of vectors that the fit counts, ``deviation`` the sum over dimensions
    of (n x - sum of x)^2, ``explained`` the component's part of all variance, and
    ``identity_error`` how far the covariance of the result is from the identity at most.
    """
    spark = embeddings.sparkSession
    rows = whole_vectors(embeddings, id_column, vector_column)
    grouped = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = written(grouped.select("x", weight.alias("weight"), "copies"), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    usual = lengths.where("length > 0").orderBy(F.desc("rows"), F.desc("length")).first()
    fit = usual and fit_whitening(distinct.where(F.size("x") == usual.length), components)
    if not fit:
        return spark.createDataFrame([], RESULT_SCHEMA)
    done = written(project(distinct.where(F.size("x") == usual.length), fit), "whitened")
    error = np.abs(covariance(done, "whitened", np.zeros(len(fit.explained)), fit.n) - np.eye(len(fit.explained))).max()

    # Vectors with many copies would crowd a task of the join; of these there are few, whatever the table's size.
    is_frequent = F.col("copies") > usual.rows / FREQUENT
    values = ["x", "deviation", "whitened"]
    frequent = F.broadcast(done.where(is_frequent).select(*values))
    rare = rows.join(frequent.select("x"), "x", "left_anti").join(done.where(~is_frequent).select(*values), "x")
    together = rows.join(frequent, "x").unionByName(rare)
    explained = F.array(*(F.lit(float(e)) for e in fit.explained))
    return together.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))
