"""What the vector searches share: cutting vectors into blocks, and merging the results of shards.

An index is a table with one row per shard, and the queries are a table with one row per block. Every
block visits every shard through an ordinary shuffle, so neither side is broadcast or collected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulwatch.session import checkpoint, releasing_shuffles, get_shuffle_partitions

# Given a shard, and the ids and vectors of queries: the query id, row id and score of each hit.
ShardSearch = Callable[
    [dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_SHARD_KEY = "dimensions int, block long, blocks long"


def select_finite_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows with an id and with only finite components.

    Floats stay floats, which halves what is shuffled and stored. Other numbers become doubles.
    """
    given = vector_type(rows.select(col(vector).alias("vector")))
    kind = given if given == "array<float>" else "array<double>"
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), col(vector).cast(kind).alias("vector")
    )
    return vectors.where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def vector_type(vectors: DataFrame) -> str:
    """The SQL type of the column ``vector``."""
    return vectors.schema["vector"].dataType.simpleString()


def build_vector_blocks(
    vectors: DataFrame,
    block_rows: int,
    build: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Deal the vectors of each length into blocks of about ``block_rows``, and store one row for each.

    ``build`` takes a block's ascending ids and its matrix, and returns the arrays that ``schema`` names.
    An id counts once, with the least of its vectors. Blocks follow a hash of the id, so they are even
    however the vectors cluster.
    """
    if block_rows < 1:
        raise ValueError("a block needs at least one row")
    fields = StructType.fromDDL(f"{_SHARD_KEY}, {schema}")
    arrow_schema = to_arrow_schema(fields)

    def build_block(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        block = {name: part.as_py() for name, part in zip(arrow_schema.names, key)}
        matrix = (
            rows["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), block["dimensions"])
        )
        return pa.Table.from_pylist(
            [block | build(rows["id"].to_numpy(), matrix)], arrow_schema
        )

    distinct = (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )
    # One row per length that occurs, so no more rows than the longest vector has components.
    lengths = vectors.groupBy(size("vector").alias("dimensions")).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    with releasing_shuffles(vectors.sparkSession):
        return checkpoint(
            distinct.join(broadcast(lengths), "dimensions")
            .withColumn("block", pmod(xxhash64("id"), "blocks"))
            .repartition(
                get_shuffle_partitions(vectors.sparkSession),
                "dimensions",
                "block",
                "blocks",
            )
            .groupBy("dimensions", "block", "blocks")
            .applyInArrow(build_block, fields)
        )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    block_rows: int,
    search: ShardSearch,
    score_type: str,
) -> DataFrame:
    """``query_id``, ``id`` and ``score`` of each shard's hits for the queries of its vectors' length."""
    blocks = build_vector_blocks(
        queries,
        block_rows,
        lambda ids, matrix: {"query_ids": ids, "query_vectors": matrix.ravel()},
        f"query_ids array<long>, query_vectors {vector_type(queries)}",
    ).withColumnsRenamed({"block": "query_block", "blocks": "query_blocks"})

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pair = {
                    name: _from_arrow_scalar(batch[name][row])
                    for name in batch.schema.names
                }
                matrix = pair["query_vectors"].reshape(
                    len(pair["query_ids"]), pair["dimensions"]
                )
                yield pa.record_batch(
                    [*search(pair, pair["query_ids"], matrix)],
                    ["query_id", "id", "score"],
                )

    shards = _replicate_per_block(index, blocks, "query_block")
    visitors = _replicate_per_block(blocks, index, "block")
    pairs = shards.hint("merge").join(visitors, ["dimensions", "block", "query_block"])
    return pairs.mapInArrow(search_pairs, f"query_id long, id long, score {score_type}")


def select_top_k_hits(
    hits: DataFrame, k: int, best_first: Column, id_column: str
) -> DataFrame:
    """Each query's ``k`` best hits, ties to the smaller id. Tasks cut to ``k`` before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(best_first, "id"))
    ranked = hits.withColumn("rank", rank).where(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _replicate_per_block(side: DataFrame, other: DataFrame, block: str) -> DataFrame:
    """Repeat each row of ``side`` for each block of ``other``, whose count per length is broadcast."""
    counts = other.select("dimensions", col(f"{block}s").alias("_count")).distinct()
    return (
        side.join(broadcast(counts), "dimensions")
        .withColumn(block, expr("explode(sequence(0L, _count - 1))"))
        .drop("_count")
        .repartition(
            get_shuffle_partitions(side.sparkSession),
            "dimensions",
            "block",
            "query_block",
        )
    )


def _from_arrow_scalar(value: pa.Scalar) -> np.ndarray | int:
    return (
        value.values.to_numpy() if isinstance(value, pa.ListScalar) else value.as_py()
    )
