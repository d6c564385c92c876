"""Approximate nearest neighbour search by Euclidean distance, with one proximity graph per shard.

Vectors are hash-partitioned by id, so duplicate vectors and dense clusters do not skew the shards.
Each block of queries is searched against every shard, and the per-shard top-k results are merged.
No vectors are broadcast or collected to the driver.
"""

import io
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from loanflow.errors import ConfigurationError
from loanflow.llm.core.arrays import lengths_to_offsets, index_in_run, concat_ranges
from loanflow.llm.core.workers import Batches, map_batches, map_groups
from loanflow.llm.search.graph import NO_NODE, GraphConfig, beam_search, build_graph
from loanflow.sources.workspace import materialize

SHARD_SIZE = 16_384
SEARCH_BEAM_WIDTH = 160

_QUERIES_PER_BLOCK = 2048
_QUERY_BATCH_SIZE = 128
# Clipping limit, in shard radii. Larger query coordinates would overflow float32 distances.
_MAX_COORDINATE = 1e15


def build_index(
    vectors: DataFrame, shard_size: int = SHARD_SIZE, shape: GraphConfig = GraphConfig()
) -> DataFrame:
    """Build and materialize an index with one ``graph`` per ``dimension`` and ``shard``.

    Indexes ``vec_id`` and ``embedding``, skipping rows where the id is null or the vector is null,
    empty, all zeros, or has a null or non-finite component. Rows are deduplicated by id and
    dimension, keeping the lexicographically smallest vector. Other columns are ignored, and empty
    input produces no shards. The result can be saved as is.
    """
    sharded_df, num_shards = _assign_partitions(vectors, "shard", shard_size)
    schema = "dimension int, shard int, graph binary"
    partitioned_df = sharded_df.repartitionById(num_shards, "shard")
    index_df = map_groups(
        partitioned_df,
        ["dimension", "shard"],
        partial(_build_shard_index, shape),
        schema,
    )
    return materialize(index_df, "vector-index")


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM_WIDTH
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact distance in
    double precision, with ties broken by the smaller id. Candidates are the vectors with the same
    dimension as the query, excluding its own id. If there are fewer than ``k``, all are returned.
    Queries are filtered and deduplicated as in ``build_index``.
    """
    if not 0 < k < beam:
        raise ConfigurationError("k must be positive and smaller than the beam")
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    queries_df, _ = _assign_partitions(queries, "block", _QUERIES_PER_BLOCK)
    shard_queries_df = (
        queries_df.groupBy("dimension", "block")
        .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
        .withColumn("shard", explode(sequence(lit(0), lit(last_shard))))
        .join(index.hint("merge"), ["dimension", "shard"])
    )
    schema = "query_id long, vec_id long, score double"
    hits_df = map_batches(
        shard_queries_df.select("graph", "queries"),
        partial(_search_shards, k, beam),
        schema,
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Filter and deduplicate vectors, then hash them into partitions of about ``target_size`` rows.

    Returns the vectors with their partition id in ``partition_col``, and the number of partitions.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(embedding, lambda value: value != 0)
    )
    num_partitions = vectors.count() // target_size + 1
    deduped_df = (
        vectors.filter(is_valid)
        .groupBy(
            col("vec_id").cast("long").alias("vec_id"),
            size(embedding).alias("dimension"),
        )
        .agg(F.min(embedding).alias("embedding"))
    )
    return (
        deduped_df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


@dataclass(frozen=True)
class _Shard:
    """A graph over distinct vectors. Node ``n`` maps to ``ids[bounds[n]:bounds[n + 1]]``."""

    vectors: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, shape: GraphConfig
    ) -> "_Shard":
        distinct, node_ids, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        graph = build_graph(_normalise_vectors(distinct, distinct), shape)
        return cls(
            distinct,
            ids[np.lexsort([ids, node_ids.ravel()])],
            lengths_to_offsets(counts),
            *graph,
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, beam: int
    ) -> Batches:
        points, targets = (
            _normalise_vectors(matrix, self.vectors)
            for matrix in (self.vectors, queries)
        )
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            nodes = beam_search(
                points, self.edges, self.entries, targets[batch_slice], beam
            )
            yield self._best(
                ids[batch_slice], queries[batch_slice].astype(np.float64), nodes, k
            )

    def _best(self, ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, k: int):
        deltas = (
            self.vectors[query_nodes] - query
            for query, query_nodes in zip(queries, nodes)
        )
        distances = np.array([np.linalg.norm(delta, axis=1) for delta in deltas])
        query_idx, beam_idx = np.nonzero(nodes != NO_NODE)
        node_ids = nodes[query_idx, beam_idx]
        # Duplicate vectors tie, so take only the k + 1 smallest ids (one may be the query's own).
        counts = np.minimum(np.diff(self.bounds)[node_ids], k + 1)
        query_id = np.repeat(ids[query_idx], counts)
        score = np.repeat(distances[query_idx, beam_idx], counts)
        vec_id = self.ids[concat_ranges(self.bounds[node_ids], counts)]
        order = np.lexsort([vec_id, score, query_id])
        order = order[vec_id[order] != query_id[order]]
        candidates = pa.record_batch(
            {"query_id": query_id, "vec_id": vec_id, "score": score}
        )
        return candidates.take(order[index_in_run(query_id[order]) < k])


def _build_shard_index(shape: GraphConfig, rows: pa.Table) -> pa.Table:
    vectors = _to_matrix(rows["embedding"].combine_chunks())
    buffer = io.BytesIO()
    np.savez(buffer, **vars(_Shard.build(rows["vec_id"].to_numpy(), vectors, shape)))
    return rows.select(["dimension", "shard"])[:1].append_column(
        "graph", [[buffer.getvalue()]]
    )


def _search_shards(k: int, beam: int, batches: Batches) -> Batches:
    for batch in batches:
        for graph, queries in zip(batch["graph"], batch["queries"]):
            shard = _Shard(**np.load(io.BytesIO(graph.as_py())))
            ids, vectors = queries.values.flatten()
            yield from shard.search(ids.to_numpy(), _to_matrix(vectors), k, beam)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _normalise_vectors(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre vectors on the shard's median, scale by its median radius, and cast to float32."""
    centre = np.median(shard_vectors, axis=0).astype(np.float64)
    radius = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip(
        (vectors - centre) / radius, -_MAX_COORDINATE, _MAX_COORDINATE
    ).astype(np.float32)
