"""Nearest vectors by inner product from randomly rotated one-bit codes.

Every vector is rotated by one random rotation and kept as the signs of its
coordinates, with its norm and the inner product between the code and the
vector's direction.  From these an inner product with any query can be
estimated within a known error.  Only vectors whose upper bound reaches the
k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Standard deviations that the error bounds allow.
ERROR_WIDTH = 3.0
#: Vectors and queries compared in one task.
STORED_ROWS = 16_384
QUERY_ROWS = 2_048


def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Index rows ``vec_id, vector, dimension, code, norm, agreement``.

    Takes ``vec_id`` and ``embedding``.  Vectors that are null or zero, or hold
    null or non-finite components, are left out.
    """
    rows = vectors.where(_usable(F.col("embedding").cast("array<double>"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("dimension")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch.column(2).to_numpy()
            for dimension in np.unique(dimensions):
                part = batch.filter(pa.array(dimensions == dimension))
                vectors = _matrix(part.column(1), part.num_rows)
                norm = np.linalg.norm(vectors, axis=1)
                # Scaled first, so that huge or tiny vectors have a norm at all.
                scale = np.abs(vectors).max(axis=1)
                norm = scale * np.linalg.norm(vectors / scale[:, None], axis=1)
                turned = (vectors / scale[:, None]) @ rotation(int(dimension))
                turned /= np.linalg.norm(turned, axis=1, keepdims=True)
                agreement = np.abs(turned).sum(axis=1) / np.sqrt(dimension)
                codes = pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, codes, pa.array(norm), pa.array(agreement)],
                    ["vec_id", "vector", "dimension", "code", "norm", "agreement"],
                )

    return rows.mapInArrow(run, "vec_id long, vector array<double>, dimension int, code binary, norm double, agreement double")


def _search_block(queries: pa.Table, stored: pa.Table, neighbours: int) -> tuple[list, list, list]:
    """For each query its nearest vectors in one block of the index."""
    wanted, vectors = _matrix(queries["vector"], len(queries)), _matrix(stored["vector"], len(stored))
    dimension = wanted.shape[1]
    packed = np.frombuffer(b"".join(stored["code"].to_pylist()), dtype=np.uint8).reshape(len(stored), -1)
    signs = np.unpackbits(packed, axis=1, count=dimension).astype(np.float32) * 2 - 1
    norm, agreement = stored["norm"].to_numpy(), stored["agreement"].to_numpy()
    ids, query_ids = stored["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    lengths = queries["norm"].to_numpy()
    turned = ((wanted / lengths[:, None]) @ rotation(dimension)).astype(np.float32) / np.sqrt(dimension)
    slack = ERROR_WIDTH * norm * np.sqrt(np.maximum(0, 1 / agreement**2 - 1) / max(1, dimension - 1))
    out: tuple[list, list, list] = ([], [], [])
    for row, query_id in enumerate(query_ids):
        estimate = (signs @ turned[row]) / agreement * norm
        others = ids != query_id
        lower = (estimate - slack)[others]
        if len(lower) > neighbours:
            bar = np.partition(lower, -neighbours)[-neighbours]
            chosen = np.flatnonzero(others & (estimate + slack >= bar))
        else:
            chosen = np.flatnonzero(others)
        # Row by row, so that equal vectors get equal scores wherever they lie.
        scores = (vectors[chosen] * wanted[row]).sum(axis=1)
        best = np.lexsort((ids[chosen], -scores))[:neighbours]
        out[0].extend([query_id] * len(best))
        out[1].extend(ids[chosen][best].tolist())
        out[2].extend(scores[best].tolist())
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query row.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, equal scores by
    smaller ``vec_id``.  A query never finds itself; a query finds fewer rows
    if there are fewer.  Vectors of different length are not compared.
    ``vec_id`` identifies a vector.
    """
    index = encode_vectors(vectors)
    rows, queries = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    stored_blocks, query_blocks = max(1, -(-rows // STORED_ROWS)), max(1, -(-queries // QUERY_ROWS))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    stored = index.withColumn("stored_block", block(stored_blocks)).withColumn("query_block", every(query_blocks))
    wanted = index.where(is_query).withColumn("query_block", block(query_blocks)).withColumn("stored_block", every(stored_blocks))
    keys = ["dimension", "stored_block", "query_block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _search_block(left, right, neighbours) if len(left) and len(right) else ([], [], [])
        return pa.table(
            [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
            ["query_id", "vec_id", "score"],
        )

    found = wanted.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
