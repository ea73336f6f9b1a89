"""Exact top-k inner product search using one ball tree per shard.

The search has two phases. First, each query searches one shard. Its kth score then serves as a lower
bound in all other shards, pruning their trees from the start and keeping worse candidates out of
the shuffle. A task processes one shard and one query block at a time, both of bounded size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwatch.llm.ball_tree import LOWEST, TopKSearch
from revwatch.llm.corpus import read_corpus
from revwatch.llm.tasks import ship_package
from revwatch.session import shuffle_partitions
from revwatch.sources.workspace import materialize_step, temporary_steps

SHARD_ROWS = 16_384
BLOCK_ROWS = 8192
SCALE = 256

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = SCALE) -> Column:
    """Scale and floor each component, clamping to int64. Non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top-k inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer array `vector`. A query never matches its own id. Ties
    go to the smaller id, and a query with fewer than k candidates returns all of them.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded. Scores are clamped to int64.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    with temporary_steps(spark) as store:
        queries, vectors = store(_filter_valid_vectors(queries)), store(
            _filter_valid_vectors(vectors)
        )
        num_shards = max(
            vectors.count() // shard_rows + 1, spark.sparkContext.defaultParallelism
        )
        num_blocks = queries.count() // block_rows + 1
        primary_shard = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        vectors = vectors.withColumn("shard", primary_shard)

        initial_queries = queries.withColumns(
            {"shard": primary_shard, "floor": F.lit(None).cast("long")}
        )
        initial_hits = store(
            _rank_top_k(
                _search_shards(
                    initial_queries, vectors, -(-num_blocks // num_shards), k
                ),
                k,
            )
        )
        lower_bounds = initial_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        fanout_queries = (
            queries.join(lower_bounds, "vec_id", "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
            .filter(F.col("shard") != primary_shard)
        )
        hits = initial_hits.drop("rank").unionByName(
            _search_shards(fanout_queries, vectors, num_blocks, k)
        )
        return materialize_step(_rank_top_k(hits, k))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _search_shards(
    queries: DataFrame, vectors: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Search each shard with the queries routed to it, split into `num_blocks` blocks."""
    spark = vectors.sparkSession
    ship_package(spark)
    query_blocks = queries.withColumns(
        {"block": F.pmod(F.hash("vec_id"), num_blocks), "asks": F.lit(True)}
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    replicated_vectors = vectors.withColumn("block", block_ids).withColumn(
        "asks", F.lit(False)
    )
    return (
        query_blocks.unionByName(replicated_vectors, allowMissingColumns=True)
        .repartition(shuffle_partitions(spark), "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(
            lambda table: _search_shard(table, k),
            "query_id long, vec_id long, score long",
        )
    )


def _search_shard(table: pa.Table, k: int) -> pa.Table:
    is_query = table["asks"].to_numpy()
    ids = table["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return _HITS_SCHEMA.empty_table()
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    search = TopKSearch(
        matrix[is_query],
        ids[is_query],
        table["floor"].fill_null(LOWEST).to_numpy()[is_query],
        k,
    )
    search.run(matrix[~is_query], ids[~is_query])
    query_ids = np.repeat(ids[is_query], search.found.sum(axis=1))
    return pa.table(
        [query_ids, search.ids[search.found], search.scores[search.found]],
        schema=_HITS_SCHEMA,
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all quantised embeddings for each id divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
