"""Approximate nearest neighbours: one small-world graph per shard of vectors, results merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.small_world import Graph, build_graph, search_graph
from panelspark.session import materialize

SHARD_ROWS = 16_384
QUERY_ROWS = 16_384


def _usable(rows: DataFrame) -> DataFrame:
    """(vec_id, vector, length) of the rows that have an id and a finite vector other than zero."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = rows.filter("vec_id is not null").select("vec_id", vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.filter(finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))


def _shards_of(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def _block(key: str | Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def index_vectors(vectors: DataFrame, copies: int, links: int = 16, width: int = 80, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graphs over the different vectors of ``vectors`` (vec_id, embedding), one row per shard and vector length.

    Equal vectors are one node with the ``copies`` smallest of their ids. Shards hold
    about ``shard_rows`` vectors each. Rows without an id, and vectors that are null,
    zero or not finite, are left out.
    """
    rows = _usable(vectors)
    shards = _shards_of(rows.count(), shard_rows)
    by_copy = Window.partitionBy("vector", "length").orderBy("vec_id")
    nodes = (
        rows.withColumn("copy", F.dense_rank().over(by_copy)).filter(F.col("copy") <= copies)
        .groupBy("vector", "length").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    )

    def build(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        number, length = (value.as_py() for value in key)
        graph, origin = build_graph(_matrix(shard["vector"], length), links, width)
        ids = shard["ids"].combine_chunks().take(pa.array(origin))
        return pa.table({
            "shard": pa.array([number], pa.int32()),
            "length": pa.array([length], pa.int32()),
            "vectors": pa.array([graph.vectors.tobytes()], pa.binary()),
            "layer_sizes": pa.array([[len(layer) for layer in graph.layers]], pa.list_(pa.int32())),
            "neighbours": pa.array([b"".join(layer.tobytes() for layer in graph.layers)], pa.binary()),
            "ids": pa.array([ids.flatten().to_numpy().astype("<i8").tobytes()], pa.binary()),
            "id_counts": pa.array([ids.value_lengths().to_numpy().astype("<i4").tobytes()], pa.binary()),
        })

    schema = "shard int, length int, vectors binary, layer_sizes array<int>, neighbours binary, ids binary, id_counts binary"
    graphs = nodes.withColumn("shard", _block("vector", shards)).groupBy("shard", "length").applyInArrow(build, schema)
    return materialize(graphs)


def _read_graph(row: dict) -> Graph:
    """The graph that a row of the index holds."""
    flat = np.frombuffer(row["neighbours"], np.int32)
    sizes = row["layer_sizes"]
    links = len(flat) // (sizes[0] + sum(sizes))
    layers, start = [], 0
    for level, size in enumerate(sizes):
        wide = links if level else 2 * links
        layers.append(flat[start : start + size * wide].reshape(size, wide))
        start += size * wide
    return Graph(np.frombuffer(row["vectors"]).reshape(-1, row["length"]), layers)


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, width: int = 160, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. ``score``
    is the Euclidean distance in double precision. Rank 1 is the nearest; equal
    distances go to the smaller id. A row with the query's own id is never its result.
    Only vectors of equal length are compared. Queries and vectors that are null, zero
    or not finite, or lack an id, take no part; rows that repeat another count once.

    The search is approximate: a beam of ``width`` nodes walks the graph of every shard.
    All vectors are indexed; ties among copies and the ranking are exact.
    """
    graphs = index_vectors(vectors, k + 1, shard_rows=shard_rows)
    shards = graphs.agg(F.max("shard")).first()[0]
    wanted = _usable(queries).distinct()
    blocks = _shards_of(wanted.count(), QUERY_ROWS)

    def search(key: tuple[pa.Scalar, ...], shard: pa.Table, points: pa.Table) -> pa.Table:
        rows: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(points):
            row = shard.to_pylist()[0]
            nodes, gaps = search_graph(_read_graph(row), _matrix(points["vector"], row["length"]), k + 1, width)
            ids, counts = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["id_counts"], "<i4")
            ends = np.cumsum(counts)
            for query, own, apart in zip(points["vec_id"].to_numpy(), nodes, gaps, strict=True):
                own, apart = own[own >= 0], apart[own >= 0]
                found = np.concatenate([ids[ends[node] - counts[node] : ends[node]] for node in own])
                apart = np.sqrt(np.repeat(apart, counts[own]))
                best = np.lexsort((found, apart))
                best = best[found[best] != query][:k]
                rows["query_id"].append(np.full(len(best), query))
                rows["vec_id"].append(found[best])
                rows["score"].append(apart[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kind), *rows[name]]) for name, kind in kinds.items()})

    keys = ["shard", "length", "block"]
    places = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys)
    asked = (
        wanted.withColumn("block", _block("vec_id", blocks))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards or 0)))).groupBy(*keys)
    )
    found = places.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
