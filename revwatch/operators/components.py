"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. The graph shrinks by a constant factor on average, regardless of its shape: a long chain
needs a logarithmic number of iterations, and each iteration is cheaper than the previous one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwatch.operators.joins import lookup_join
from revwatch.sources.workspace import Store, materialize_step, temporary_steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in a (`source`, `target`) edge list.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    with temporary_steps(edges.sparkSession) as store:
        return materialize_step(_contract_graph(edges, store))


def _contract_graph(edges: DataFrame, store: Store) -> DataFrame:
    edges = store(_normalize_edges(edges))
    mappings = []
    for iteration in count():
        mappings.append(store(_find_merge_targets(edges, iteration)))
        for endpoint in ("source", "target"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1])
        edges = store(_normalize_edges(edges))
        if edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = store(_relabel_nodes(mappings.pop(), "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    source, target = F.col("source"), F.col("target")
    return (
        edges.filter(source != target)
        .select(
            F.least(source, target).alias("source"),
            F.greatest(source, target).alias("target"),
        )
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(iteration), node)

    lower_endpoint = F.when(
        hash_node("source") < hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            lower_endpoint.alias("lower"),
        )
        .groupBy("node")
        .agg(F.min_by("lower", hash_node("lower")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = lookup_join(df, labels, [column])
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")
