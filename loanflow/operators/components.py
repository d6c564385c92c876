"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and the number of iterations is logarithmic in the path length.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least, when

from loanflow.operators.keyed import key_window, with_group_aggregate
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.workspace import create_temp_dir

# A node with a higher degree is a supernode, whose edges must be spread across tasks.
MAX_EDGES_PER_TASK = 10_000

_AddMinNeighbour = Callable[[DataFrame], DataFrame]


def connected_components(
    input_edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with its smallest reachable node, as ``component``.

    ``input_edges_df`` must have two non-null columns of the same type. Direction and duplicates
    are ignored. Each iteration is checkpointed to shared storage, so losing an executor costs at
    most one iteration. Salting triples the shuffles, so only iterations with a supernode use it.
    """
    checkpoint_dir = create_temp_dir(input_edges_df.sparkSession, "components")
    endpoints = input_edges_df.columns
    edges_df = input_edges_df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges_df = edges_df.filter(col("high") != col("low")).distinct()
    for iteration in count():
        edges_df = overwrite_parquet(edges_df, f"{checkpoint_dir}/{iteration % 2}")
        unconverged_count, max_degree = _compute_graph_stats(edges_df)
        if not unconverged_count:
            break
        add_min_neighbour = (
            _with_min_neighbour_salted
            if max_degree > max_edges_per_task
            else _with_min_neighbour_windowed
        )
        edges_df = _small_star(
            _large_star(edges_df, add_min_neighbour), add_min_neighbour
        )
    roots_df = edges_df.select(col("low").alias("high"), "low").distinct()
    return edges_df.unionByName(roots_df).toDF("node", "component")


def _compute_graph_stats(edges_df: DataFrame) -> tuple[int, int | None]:
    """Return the count of nodes that are neither a star's root nor a leaf, and the max degree."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("links"),
            bool_or(col("other") < col("node")).alias("leaf"),
        )
    )
    is_unconverged = col("leaf") & (col("links") > 1)
    return tuple(node_stats_df.agg(count_if(is_unconverged), F.max("links")).first())


def _large_star(edges_df: DataFrame, add_min_neighbour: _AddMinNeighbour) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        add_min_neighbour(_symmetrize_edges(edges_df))
        .filter(col("other") > col("node"))
        .select(col("other").alias("high"), least("node", "smallest").alias("low"))
    )


def _small_star(edges_df: DataFrame, add_min_neighbour: _AddMinNeighbour) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    reconnected_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return (
        add_min_neighbour(edges_df.toDF("node", "other"))
        .select(reconnected_node.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("low", "high")).toDF("node", "other")


def _with_min_neighbour_windowed(neighbours: DataFrame) -> DataFrame:
    return neighbours.withColumn("smallest", F.min("other").over(key_window("node")))


def _with_min_neighbour_salted(neighbours: DataFrame) -> DataFrame:
    return with_group_aggregate(
        neighbours, ["node"], "smallest", F.min, col("other"), ["other"]
    )
