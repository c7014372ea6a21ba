"""Whitening of embeddings with Spark MLlib's BlockMatrix.

Vectors are first put on a whole-number grid, so that sums over any number of rows are exact.
The distinct vectors, centred, become the indexed rows of a BlockMatrix. Its transpose times
itself is the scatter matrix, whose size depends only on the number of dimensions; its
eigenvectors are found on the driver. Multiplying the centred rows by them, scaled, gives the
whitened rows.

Odd input: vectors that are null or empty, or that hold a null or a value that is not finite,
take no part, nor do those of another length than most; repeated rows each give a result but
count once in all statistics; directions without any variance have no component, so a table
whose vectors are all equal gives an empty result, as does an empty table; columns other than
the id and the vector are not read.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brevity.llm.rows import numbered
from brevity.session import stage

#: A vector's entry c becomes floor(GRID * c) + OFFSET.
GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Rows of a block, and blocks of rows that one task multiplies.
BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 16
#: A direction with less than this share of the largest eigenvalue holds only rounding errors.
NO_VARIANCE = 1e-12


def usable_points(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, x)``: the vectors that take part, on the grid."""
    entries = F.transform(vector_col, lambda c: c.cast("double"))

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    # The grid is taken within the condition, since filters may be applied in any order.
    on_grid = F.when(F.forall("v", finite), F.transform("v", lambda c: F.floor(c * GRID).cast("long") + OFFSET))
    points = vectors.select(F.col(id_col).alias("id"), entries.alias("v")).select("id", on_grid.alias("x")).where("x is not null")
    lengths = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return points.where((F.size("x") == (lengths["length"] if lengths else 0)) & (F.size("x") > 0))


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """A BlockMatrix from rows ``(row, values)``; rows that are not there count as zero."""
    vectors = rows.select(F.col("row").cast("long"), array_to_vector("values").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, width).toBlockMatrix(BLOCK_ROWS, BLOCK_ROWS)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The product is a single small block. Python's ``multiply`` would gather all rows in one task for
    it; the JVM's also takes a number of splits, whose products it adds up.
    """
    splits = max(1, matrix.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK))
    rows = matrix._java_matrix_wrapper
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", rows._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def matrix_rows(matrix: BlockMatrix) -> DataFrame:
    """``(row, values)`` of a BlockMatrix."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("row", "vector").select("row", vector_to_array("vector").alias("values"))


def components(scattered: np.ndarray, rows: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The directions of largest variance, scaled to whiten, as columns, and each one's share of all variance."""
    covariance = scattered / rows
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:count]
    order = order[variances[order] > max(variances.max(), 0.0) * NO_VARIANCE]
    return directions[:, order] / np.sqrt(variances[order]), variances[order] / np.trace(covariance)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Returns ``id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times the square of ``n``), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (the largest
    entry by which the covariance of the whitened vectors differs from the identity).
    """
    spark = vectors.sparkSession
    points = numbered(usable_points(vectors, id_col, vector_col), "whitening-points")
    distinct = stage(points.groupBy("x").agg(F.min("row").alias("row")), "whitening-distinct")
    n = distinct.count()
    # One sum per dimension.
    by_dimension = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"))
    sums = [r["sum"] for r in by_dimension.orderBy("at").collect()]
    id_type = points.schema["id"].dataType.simpleString()
    result = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return spark.createDataFrame([], result)

    apart = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, total: x * F.lit(n).cast("long") - total)

    def centred(rows: DataFrame) -> BlockMatrix:
        return block_matrix(rows.select("row", F.transform(apart, lambda a: a / F.lit(float(n))).alias("values")), len(sums))

    fitted = centred(distinct)
    scaled, explained = components(scatter(fitted), n, count)
    if not len(explained):
        return spark.createDataFrame([], result)
    whitening = block_matrix(
        spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(scaled)], "row long, values array<double>"), len(explained)
    )
    error = float(np.abs(scatter(fitted.multiply(whitening)) / n - np.eye(len(explained))).max())
    whitened = matrix_rows(centred(points).multiply(whitening))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: total + a * a)
    return (
        points.select("row", "id", deviation.alias("deviation"))
        .join(whitened, "row")
        .select("id", "deviation", F.posexplode("values").alias("at", "whitened"))
        .select(
            "id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(explained.tolist()), F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
