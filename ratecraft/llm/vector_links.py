"""Near-duplicate vectors by cosine: a subspace pigeonhole join with exact verification.

Unit vectors with cosine c lie at squared distance 2 - 2c. Rotated vectors are cut into ``blocks`` subspaces; a
linked pair must be within its share, (2 - 2c) / blocks, in at least one of them. Each subspace is range-joined on
its leading axis, pairs within the share are candidates, and the cosine of every candidate is checked in double
precision. Rotated coordinates are rounded to integers (the share is widened by the rounding), so that every task
takes the same decision about a pair and counts it only in the first subspace that finds it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.arrays import merge_roots, whole_groups
from ratecraft.llm.tiles import deal_tiles
from ratecraft.operators.components import star_forest
from ratecraft.sources.tables import materialize, read_table

SCALE = 1024  # integer steps per unit length; sums of squares stay exact in single precision
TILE = 1 << 16  # vectors of a chunk: a task holds two chunks, and a vector is sent once for every chunk of its cell
SAMPLE = 20_000  # vectors that the rotation is fitted on; links don't depend on it


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles, short ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_rotation(sample: np.ndarray, blocks: int) -> np.ndarray:
    """Principal axes dealt to the blocks in turn, so that each block leads with an axis of large spread."""
    width = sample.shape[1]
    _, axes = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 and width > 1 else np.eye(width))
    axes = axes[:, ::-1]
    return np.concatenate([axes[:, b::blocks] for b in range(blocks)], axis=1)


def _compare(group: pa.Table, key: tuple, width: int, cuts: list[int], limits: list[int], min_cosine: float):
    """Links of one tile: (vec ids, links found, smallest linked id within the tile) of the vectors with links."""
    block, _, ti, tj = key
    ids, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
    order = np.argsort(ids, kind="stable")
    group, ids, copies = group.take(order), ids[order], copies[order]
    chunk, home = group["chunk"].to_numpy(), group["home"].to_numpy(zero_copy_only=False)
    unit = _unit(_matrix(group["vector"].combine_chunks(), width))
    grid = np.frombuffer(b"".join(group["grid"].to_pylist()), np.int16).reshape(-1, width).astype(np.float32)
    part = [grid[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    half = [(p * p).sum(axis=1) / 2 for p in part]

    # One product tells all: -1/2 squared distance, and far below any limit if both vectors are visitors.
    one, away = np.ones(len(ids), np.float32), ~home * np.float32(1 << 12)
    this = np.column_stack([part[block], -half[block], one, -away])
    other = np.column_stack([part[block], one, -half[block], away])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    left, right = np.flatnonzero(chunk == ti), np.flatnonzero(chunk == tj)
    other = np.ascontiguousarray(other[right].T)
    for start in range(0, len(left), 256):
        rows, first = left[start : start + 256], start if ti == tj else 0
        near = this[rows] @ other[:, first:] >= -limits[block] / 2
        keep = near.any(axis=1)
        if not keep.any():
            continue
        near, rows = near[keep], rows[keep]
        kept = near.any(axis=0)
        near, cols = near[:, kept], right[first:][kept]
        if ti == tj:
            near &= rows[:, None] < cols[None, :]
        for b in range(block):  # counted where the first close block found it
            near &= part[b][rows] @ part[b][cols].T - half[b][rows][:, None] - half[b][cols] < -limits[b] / 2
        near &= unit[rows] @ unit[cols].T >= min_cosine
        links[rows] += near @ copies[cols]
        links[cols] += copies[rows] @ near
        for k in np.flatnonzero(near.any(axis=1)):
            merge_roots(root, rows[k], cols[near[k]])
    found = np.flatnonzero(links)
    return ids[found], links[found], ids[root[found]]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9,
                 blocks: int = 4, tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: links are pairs with cosine >= ``min_cosine``.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing. Equal vectors are
    compared once and counted by their number; a repeated row counts as one more vector. A vector shorter than the
    longest counts as filled up with zeros. Only vectors that share a stretch of an axis are compared, but on data
    without structure that is a fixed share of all pairs, so the work there grows with the square of the table.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    usable = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("k1", F.xxhash64("vector")).withColumn("k2", F.xxhash64(F.lit(1), "vector"))
    classes = materialize(
        rows.where("usable").groupBy("k1", "k2").agg(
            F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        spark, "vector_classes")
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = min(blocks, width)
    sample = classes.select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    rotation = principal_rotation(_unit(_matrix(sample, width)) if len(sample) else np.zeros((0, width)), blocks)
    cuts = [0, *np.cumsum([len(range(b, width, blocks)) for b in range(blocks)]).tolist()]
    share = math.sqrt(max(0.0, 2 - 2 * min_cosine) / blocks) * SCALE
    reach = [share + math.sqrt(b - a) + 1e-3 for a, b in zip(cuts, cuts[1:], strict=False)]
    limits = [math.ceil(r * r) for r in reach]

    def place(batches):
        for batch in batches:
            grid = np.rint(_unit(_matrix(batch.column("vector"), width)) @ rotation * SCALE).astype(np.int16)
            raw = [x.tobytes() for x in grid]
            for b in range(blocks):
                cell = np.floor_divide(grid[:, cuts[b]], math.ceil(reach[b])).astype(np.int32)
                for step in (0, 1):  # a vector also visits the next cell
                    yield pa.record_batch({
                        "block": pa.array(np.full(len(cell), b, np.int32)), "cell": pa.array(cell + np.int32(step)),
                        "home": pa.array(np.full(len(cell), step == 0)), "rep": batch.column("rep"),
                        "copies": batch.column("copies"), "vector": batch.column("vector"),
                        "grid": pa.array(raw, pa.binary())})

    kind = classes.schema["vector"].dataType.simpleString()
    placed = classes.select("rep", "copies", "vector").mapInArrow(
        place, f"block int, cell int, home boolean, rep bigint, copies bigint, vector {kind}, grid binary")
    # One row per cell: an axis of a unit vector spans at most 2 / reach + 2 of them.
    sizes = placed.groupBy("block", "cell").agg(F.count(F.lit(1)).alias("size"))
    tiles = deal_tiles(placed.join(F.broadcast(sizes), ["block", "cell"]), ["block", "cell"], F.col("rep"), "size", tile)

    def compare(batches):
        for key, group in whole_groups(batches, "block", "cell", "ti", "tj"):
            ids, links, root = _compare(group, key, width, cuts, limits, min_cosine)
            yield pa.record_batch({"rep": pa.array(ids), "links": pa.array(links), "root": pa.array(root)})

    found = materialize(tiles.mapInArrow(compare, "rep bigint, links bigint, root bigint"), spark, "vector_links")
    forest = star_forest(found.where("rep > root").select(F.col("rep").alias("hi"), F.col("root").alias("lo")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    answer = classes.select("k1", "k2", "rep", "copies").join(links, "rep", "left").join(
        forest, F.col("rep") == F.col("hi"), "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("lo", "rep").alias("lo"))
    k1, k2 = (F.when(F.col("usable"), F.col(k)).alias(k) for k in ("k1", "k2"))
    component = F.coalesce("lo", "vec_id")
    return rows.select("vec_id", k1, k2).join(answer, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of the whole embeddings table."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
