import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import bit_sliced, hnsw, hnsw_graph, queries
from haulwatch.llm.queries_sql import BEST_MATCHING_EMBEDDINGS
from tests.llm.builders import embeddings, collect_sorted_rows

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(vectors, query_ids, k, cost_fn):
    """Return each query's ``k`` lowest-cost neighbours, excluding itself, as (query_id, rank, vec_id, cost)."""
    return [
        (query_id, rank, vec_id, cost)
        for query_id in query_ids
        for rank, (cost, vec_id) in enumerate(
            sorted(
                (cost_fn(vectors[query_id], vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def test_nearest_neighbour_query_has_high_recall_and_exact_distances(spark, corpus):
    vectors = {
        row.vec_id: row.embedding for row in corpus.table("embeddings").collect()
    }
    actual = sorted(collect_sorted_rows(queries.nearest_embeddings(spark, corpus.path)))
    expected = brute_force_top_k(
        vectors,
        sorted(vec_id for vec_id in vectors if vec_id % 100 == 0),
        10,
        math.dist,
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual], rel=1e-12
    )


def test_persisted_sharded_index_has_high_recall_with_dense_cluster(spark, folder):
    matrix = np.random.default_rng(1).normal(size=(3_000, 32))
    matrix[::3] = matrix[0] + matrix[::3] / 100
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    hnsw.build_index(df, shard_rows=1_000).write.parquet(folder)
    index = spark.read.parquet(folder)
    assert (
        sorted(vec_id for (ids,) in collect_sorted_rows(index, "ids") for vec_id in ids)
        == list(vectors)
        and index.count() == 3
    )

    actual = collect_sorted_rows(
        hnsw.nearest_neighbours(index, df.filter("vec_id % 50 = 0"), 10, block_rows=25),
        "query_id",
        "vec_id",
    )
    expected = {
        row[::2]
        for row in brute_force_top_k(vectors, range(0, 3_000, 50), 10, math.dist)
    }
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_hnsw_layers_shrink_and_links_stay_within_layer():
    rng = np.random.default_rng(2)
    sizes = hnsw_graph.layer_sizes(1_500, 8, rng)
    layers = hnsw_graph.layer_views(
        hnsw_graph.build(rng.normal(size=(1_500, 8)), sizes, 8, 32), sizes, 8
    )
    assert sizes[0] == 1_500 and 120 < sizes[1] < 260 and len(sizes) > 2
    assert [layer.shape[1] for layer in layers[:3]] == [16, 8, 8]
    for layer in layers[:3]:
        for node, links in enumerate(layer.tolist()):
            neighbours = [link for link in links if link != hnsw_graph.NO_NODE]
            assert (
                neighbours
                and len(set(neighbours)) == len(neighbours)
                and node not in neighbours
                and max(neighbours) < len(layer)
            )


def test_nearest_neighbours_handles_edge_cases(spark):
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in range(10, 80)]
    df = embeddings(
        spark,
        [
            (1, [3.0, 0.0]),
            (1, [3.0, 0.0]),
            (2, [0.0, 0.0]),
            (3, [1.0]),
            (4, [3.0]),
            (5, []),
            *duplicates,
            *INVALID_VECTOR_ROWS,
        ],
    )
    index = hnsw.build_index(df)
    actual = hnsw.nearest_neighbours(
        index, df.filter("vec_id NOT BETWEEN 11 AND 79"), 2
    )
    assert sorted(collect_sorted_rows(actual)) == [
        (1, 1, 10, 4),
        (1, 2, 11, 4),
        (3, 1, 4, 2),
        (4, 1, 3, 2),
        (10, 1, 11, 0),
        (10, 2, 12, 0),
    ]
    assert hnsw.nearest_neighbours(hnsw.build_index(df.limit(0)), df, 2).isEmpty()
    assert hnsw.nearest_neighbours(index, df.limit(0), 2).isEmpty()


def test_inner_product_query_matches_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.register("embeddings", corpus.table("embeddings").toArrow())
    expected = conn.sql(BEST_MATCHING_EMBEDDINGS).fetchall()
    assert (
        sorted(
            collect_sorted_rows(queries.best_matching_embeddings(spark, corpus.path))
        )
        == sorted(expected)
        != []
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 7), st.integers(1, 70))
def test_bit_sliced_top_rows_have_largest_weighted_sums(seed, num_bits, k):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 1 << num_bits, (5, 128))
    weights = rng.integers(0, 1 << num_bits, 5)
    slices = np.packbits(
        [values >> bit & 1 for bit in range(num_bits)], axis=-1, bitorder="little"
    ).view(np.uint64)
    actual = bit_sliced.top_rows(
        bit_sliced.weighted_sum(slices, weights), ~np.zeros(2, np.uint64), k
    )
    assert sorted(actual) == sorted(np.argsort(-(weights @ values), kind="stable")[:k])


def test_inner_products_are_exact_across_shards_with_ties_and_extreme_values(spark):
    vectors = dict(
        enumerate((np.random.default_rng(3).integers(-2, 3, (85, 2)) / 300).tolist())
    )
    vectors |= {85: [8e6, -8e6], 86: [-8e6, 8e6], 87: [7.9e6, -8e6], 88: [0.0, 0.0]}
    df = embeddings(
        spark,
        [
            *vectors.items(),
            (7, vectors[7]),
            (89, [1e300, 1.0]),
            (94, []),
            *INVALID_VECTOR_ROWS,
        ],
    )
    actual = bit_sliced.top_inner_products(
        bit_sliced.build_index(df, shard_rows=30), df, 5, block_rows=40
    )
    expected = brute_force_top_k(
        vectors,
        vectors,
        5,
        lambda *pair: -sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(*pair)
        ),
    )
    assert sorted(collect_sorted_rows(actual)) == [
        (*row[:3], -row[3]) for row in expected
    ]


def test_inner_products_with_fewer_than_k_rows(spark):
    df = embeddings(spark, [(1, [1.0]), (2, [-0.5]), (3, [1.0, 1.0])])
    assert collect_sorted_rows(
        bit_sliced.top_inner_products(bit_sliced.build_index(df), df, 5)
    ) == [(1, 1, 2, -32_768), (2, 1, 1, -32_768)]
    assert bit_sliced.top_inner_products(
        bit_sliced.build_index(df.limit(0)), df.limit(0), 5
    ).isEmpty()
