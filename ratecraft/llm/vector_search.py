"""Exact search for the highest inner products: blocks of similar vectors, visited in the order of their bounds.

Vectors are rounded down to whole numbers. The table is dealt into tiles; within a tile, vectors are sorted by their
nearest pivot and id and cut into blocks, each with the largest and smallest value per component. These bound every
product of a query with the block. A query visits blocks from the highest bound down, scores a whole block at a time,
and stops when the next bound lies below its k-th best score. It starts with the k-th best score among a sample, so that
most tiles have little to add. Pivots and sample only save work; the result is exact without them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.arrays import whole_groups
from ratecraft.llm.vector_links import _matrix
from ratecraft.sources.tables import read_table

SAMPLE = 4096  # vectors that give pivots and starting scores
PIVOTS = 32
TILE = 65_536  # vectors, and queries, that one step compares at most (on average)
BLOCK = 256
NONE = -(1 << 62)


def _top_keys(scores: np.ndarray, k: int) -> np.ndarray:
    return -np.partition(-scores, k - 1, axis=1)[:, :k] if scores.shape[1] > k else scores


def search_blocks(vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  least: np.ndarray, k: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of each query's k highest products with other ids, none below ``least``."""
    order = np.lexsort((ids, cells))
    starts = np.arange(0, len(ids), block)
    vectors, own = vectors[order], ids[order]
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))[::-1]  # the smaller the id, the higher
    place = place[order]
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visit = np.argsort(-bound, axis=1)
    best = np.full((len(queries), k), NONE)  # score and place in one number, so that equal scores are ranked too
    for turn in range(len(starts)):
        now = visit[:, turn]
        open_ = bound[np.arange(len(now)), now] >= least
        if not open_.any():
            break
        for b in np.unique(now[open_]):
            rows = np.flatnonzero(open_ & (now == b))
            at = slice(starts[b], starts[b] + block)
            score = (queries[rows] @ vectors[at].T).astype(np.int64)
            key = score * len(ids) + place[at]
            key[(score < least[rows, None]) | (query_ids[rows, None] == own[at])] = NONE
            best[rows] = _top_keys(np.concatenate([best[rows], key], axis=1), k)
            worst = best[rows].min(axis=1)
            least[rows] = np.where(worst > NONE, np.maximum(least[rows], worst // len(ids)), least[rows])
    query, column = np.nonzero(best > NONE)
    key = best[query, column]
    row = np.empty(len(ids), np.int64)
    row[place] = order
    return query, row[key % len(ids)], key // len(ids)


def highest_products(vectors: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                     scale: int = 64, tile: int = TILE, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that meets the condition ``queries``, the ``k`` highest products.

    A component x counts as floor(scale * x). A query is compared with all rows but those of its own id; equal scores
    come by ascending id. Vectors that are null or hold null or non-finite components, and rows without an id, take no
    part. Vectors shorter than the longest are filled up with zeros. The work grows with queries times vectors, less what
    the bounds save. Components so large that products leave whole doubles are refused.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select(
        F.col(id_col).cast("long").alias("id"), F.expr(queries).alias("asks"), v.alias("vector"))
    n, n_asks, width, largest = rows.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, largest = width or 1, int(scale * (largest or 0)) + 1
    if width * largest**2 * min(n, 2 * tile) >= 2**62 or width * largest**2 >= 2**53:
        raise ValueError(f"components of up to {largest} (scaled) are too large for exact products")
    whole = next(t for t in (np.int8, np.int16, np.int32) if largest <= np.iinfo(t).max)

    def grid(column: pa.Array) -> np.ndarray:
        return np.floor(_matrix(column, width) * scale)

    known = rows.select("id", "vector").limit(SAMPLE).toArrow()
    sample_ids = known["id"].to_numpy()
    sample = grid(known["vector"].combine_chunks()).astype(whole) if len(known) else np.zeros((0, width), whole)

    def pack(batches):
        pivots, others = sample[:PIVOTS].astype(np.float64), sample.astype(np.float64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x, ids, asks = grid(batch.column("vector")), batch.column("id").to_numpy(), batch.column("asks").fill_null(False).to_numpy(zero_copy_only=False)
            cell = (x @ pivots.T - (pivots**2).sum(axis=1) / 2).argmax(axis=1)
            least = np.full(len(x), NONE)
            for start in range(0, len(x) if len(others) > k else 0, 1024):
                own = np.flatnonzero(asks[start : start + 1024]) + start
                score = x[own] @ others.T
                score[ids[own, None] == sample_ids] = -np.inf
                worst = _top_keys(score, k).min(axis=1) if len(own) else score[:, 0]
                least[own[np.isfinite(worst)]] = worst[np.isfinite(worst)]
            yield pa.record_batch({"id": batch.column("id"), "asks": pa.array(asks), "cell": pa.array(cell.astype(np.int32)), "least": pa.array(least),
                                   "grid": pa.array([r.tobytes() for r in x.astype(whole)], pa.binary())})

    # Tiles of vectors by tiles of queries; small tables are cut finer to keep every core busy.
    size = min(tile, max(1024, n // (2 * spark.sparkContext.defaultParallelism)))
    shards, groups = -(-n // size) or 1, -(-n_asks // tile) or 1
    packed = rows.mapInArrow(pack, "id bigint, asks boolean, cell int, least bigint, grid binary")

    def spread(part: DataFrame, kind: int, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return part.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))).select(
            "shard", "part", F.lit(kind).alias("kind"), "id", "cell", "least", "grid")

    tiles = spread(packed, 0, "shard", shards, "part", groups).unionByName(spread(packed.where("asks"), 1, "part", groups, "shard", shards))

    def compare(batches):
        for _, both in whole_groups(batches, "shard", "part"):
            kind, ids = both["kind"].to_numpy(), both["id"].to_numpy()
            x = np.frombuffer(b"".join(both["grid"].to_pylist()), whole).reshape(-1, width).astype(np.float64)
            known, asked = np.flatnonzero(kind == 0), np.flatnonzero(kind == 1)
            if not len(known):
                continue
            for start in range(0, len(asked), 4096):
                own = asked[start : start + 4096]
                query, row, score = search_blocks(x[known], ids[known], both["cell"].to_numpy()[known], x[own], ids[own],
                                                  both["least"].to_numpy()[own], k, block)
                yield pa.record_batch({"query_id": pa.array(ids[own][query]), "vec_id": pa.array(ids[known][row]), "score": pa.array(score)})

    found = tiles.repartition("shard", "part").sortWithinPartitions("shard", "part").mapInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest products of every twentieth vector with all others of the embeddings table."""
    return highest_products(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
