"""Exact nearest vectors by inner product, processed in order of vector length.

Vectors are dealt to blocks by descending length.  Each query first meets the longest vectors of
all, which gives a score that its answers must reach.  By the Cauchy-Schwarz inequality no vector
of a block can reach it if the product of the lengths is smaller, so most queries skip the blocks of
short vectors.  Inside a block the vectors are rotated so that the first coordinates carry most of
their length; the product over these, plus the bound on the rest, rules out most of what is left.
The scores of the remaining pairs are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import job_folder

# The longest vectors, which every query meets first and to which the rotation is fitted.
SEED_VECTORS = 2_048
BLOCK_VECTORS = 20_000
LEAST_BLOCKS = 64
# Queries that one task holds at a time.
PART_QUERIES = 20_000
# Coordinates of the first, pruning product.
LEADING = 16
QUERIES_AT_ONCE = 128
# Share of pairs left by the pruning product below which queries are scored one by one.
FEW_LEFT = 1 / 16
# Sums of whole numbers below these are exact.
_EXACT = ((2.0**24, np.float32), (2.0**52, np.float64))


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is not a number."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    sound = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(sound, F.transform(numbers, lambda x: F.floor(x * scale).cast("bigint")))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floats are exact, and faster, while all sums stay small."""
    most = np.sqrt((queries.astype(float) ** 2).sum(1).max(initial=0) * (vectors.astype(float) ** 2).sum(1).max(initial=0))
    kind = next((kind for bound, kind in _EXACT if most < bound), np.int64)
    return queries.astype(kind, copy=False) @ vectors.T.astype(kind, copy=False)


def _best(scores: np.ndarray, left: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row among those ``left``, equal ones by the smaller id."""
    many = np.flatnonzero(np.count_nonzero(left, axis=1) > k)
    if len(many):
        among = np.where(left[many], scores[many], scores.min())
        left[many] &= among >= np.partition(among, -k, axis=1)[:, -k, None]
    row, column = np.nonzero(left)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _route(batches: Iterator[pa.RecordBatch], seed_ids, seed, block_lengths, k, width, parts) -> Iterator[pa.RecordBatch]:
    """Send every query to the blocks that may hold one of its answers."""
    names = ["block", "part", "query_id", "q", "reach"]
    for batch in batches:
        for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            ids, queries = rows.column("vec_id").to_numpy(), _matrix(rows.column("v"), width)
            scores = _products(queries, seed).astype(float)
            scores[ids[:, None] == seed_ids[None, :]] = -np.inf
            reach = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
            lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
            # A little slack covers the rounding of the lengths.
            who, block = np.nonzero(lengths[:, None] * block_lengths[None, :] * (1 + 1e-9) + 1e-6 >= reach[:, None])
            columns = [
                pa.array(block.astype(np.int32)), pa.array((ids[who] // 50 % parts).astype(np.int32)), pa.array(ids[who]),
                rows.column("v").take(pa.array(who)), pa.array(reach[who]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _leading(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The leading coordinates and the length of the rest; their products are never below those of the vectors."""
    turned = vectors @ rotation
    return np.column_stack([turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(1))])


def _search_block(queries: pa.Table, vectors: pa.Table, rotation: np.ndarray, k: int, width: int) -> pa.Table:
    if not queries.num_rows or not vectors.num_rows:
        return _FOUND.empty_table()
    ids, all_vectors = vectors.column("vec_id").to_numpy(), _matrix(vectors.column("v"), width)
    query_ids, wanted = queries.column("query_id").to_numpy(), _matrix(queries.column("q"), width)
    reaches = queries.column("reach").to_numpy()
    short = _leading(all_vectors, rotation)
    longest = np.sqrt((short**2).sum(1).max())
    found: list[tuple] = []
    for i in range(0, len(query_ids), QUERIES_AT_ONCE):
        own, some, reach = (x[i : i + QUERIES_AT_ONCE] for x in (query_ids, wanted, reaches))
        spun = _leading(some, rotation)
        # A little slack covers the rounding of the bounds.
        least = reach - 1e-9 * longest * np.sqrt((spun**2).sum(1)) - 1e-6
        left = (spun @ short.T >= least[:, None]) & (own[:, None] != ids[None, :])
        # Where much is left, one product of all queries costs far less than one for each.
        step = 1 if np.count_nonzero(left) < FEW_LEFT * left.size else len(own)
        for j in range(0, len(own), step):
            group = slice(j, j + step)
            near = np.flatnonzero(left[group].any(axis=0))
            if len(near):
                scores = _products(some[group], all_vectors[near])
                enough = left[group][:, near] & (scores >= reach[group, None])
                row, column = _best(scores, enough, ids[near], k)
                found.append((own[group][row], ids[near][column], scores[row, column].astype(np.int64)))
    if not found:
        return _FOUND.empty_table()
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], schema=_FOUND)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner products.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers; rows where either is null
    take no part, and missing last components count as 0.  Equal scores go to the smaller id, and
    a query never finds its own id.  Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND v IS NOT NULL").select(F.col("vec_id").cast("bigint"), "v", is_query.alias("is_query"))
    count, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, 1)
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = rows.withColumn("v", padded).withColumn("length", length)
    blocks = max(LEAST_BLOCKS, -(-count // BLOCK_VECTORS))
    # Equal lengths are dealt on by id, so a vector that is very common fills no single block.
    dealt = rows.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id())
    path = job_folder(spark, "vector-blocks")
    dealt.write.parquet(path)
    stored = spark.read.schema(dealt.schema).parquet(path)

    seed = stored.orderBy(F.desc("length"), "vec_id").limit(SEED_VECTORS).select("vec_id", "v").toArrow()
    seed_ids, longest = seed.column("vec_id").to_numpy(), _matrix(seed.column("v"), width)
    rotation = np.linalg.svd(longest.astype(float), full_matrices=True)[2].T if len(longest) else np.eye(width)
    found = {r["block"]: r["most"] for r in stored.groupBy("block").agg(F.max("length").alias("most")).collect()}
    block_lengths = np.array([found.get(b, -1.0) for b in range(max(found, default=0) + 1)])
    queries = stored.where("is_query").select("vec_id", "v")
    parts = max(1, -(-queries.count() // PART_QUERIES))

    route = partial(_route, seed_ids=seed_ids, seed=longest, block_lengths=block_lengths, k=k, width=width, parts=parts)
    routed = queries.mapInArrow(route, "block int, part int, query_id bigint, q array<bigint>, reach double")
    held = stored.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "vec_id", "v")
    search = partial(_search_block, rotation=rotation, k=k, width=width)
    near = routed.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(
        lambda left, right: search(left, right), "query_id bigint, vec_id bigint, score bigint"
    )
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(embeddings: DataFrame) -> DataFrame:
    """The five best neighbours of every fiftieth vector, by products of components scaled to whole numbers."""
    vectors = embeddings.select("vec_id", scaled_components(F.col("embedding")).alias("v"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
