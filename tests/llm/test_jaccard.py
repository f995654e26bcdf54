import random
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from haulwatch.errors import SetupError
from haulwatch.llm import jaccard, queries
from haulwatch.llm.components import connected_components
from haulwatch.llm.jaccard import JaccardSettings, drop_near_duplicates, jaccard_join
from haulwatch.llm.minhash import Banding, band_hashes, intersection_sizes
from haulwatch.session import create_local_frame
from tests.llm.builders import documents, generate_text, collect_sorted_rows


def brute_force_deduplicate(texts):
    """Return (document ID, class ID, link count, exact duplicate count) for each document in ``texts``."""
    shingles = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    neighbors = {
        doc_id: [
            other
            for other in shingles
            if other != doc_id
            and 9 * len(doc_shingles & shingles[other])
            >= 4 * (len(doc_shingles) + len(shingles[other]))
        ]
        for doc_id, doc_shingles in shingles.items()
    }
    class_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root
                stack += neighbors[doc_id]
    return sorted(
        (
            doc_id,
            class_ids[doc_id],
            len(neighbors[doc_id]),
            list(texts.values()).count(texts[doc_id]) - 1,
        )
        for doc_id in texts
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a large near-duplicate cluster, a sliding-window chain, exact duplicates and prefix-only overlaps."""
    words = generate_text(2, 400).split()
    return [
        *(
            apply_random_edits(generate_text(1, 120), seed, seed % 3 + 1)
            for seed in range(90)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 8)),
        *[generate_text(1, 120)] * 40,
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 15)}"
            for seed in range(100, 130)
        ),
    ]


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert JaccardSettings().banding == (31, 6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999 <= Banding(31, 6).recall(0.8)
        and Banding(28, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(SetupError):
        Banding.for_recall(0.1, 0.9999, 5)


def test_band_collision_rate_matches_theoretical_probability():
    hashes = np.random.default_rng(0).integers(0, 2**64, (1_000, 100), np.uint64)
    left, right = (
        band_hashes(list(subset), Banding(31, 6), 0)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).sum(axis=1).var() == pytest.approx(
        31 * 0.8**6 * (1 - 0.8**6), rel=0.15
    )


@pytest.mark.parametrize("share", [0.05, 1.0])
def test_intersection_sizes_are_exact_for_sparse_and_dense_pair_masks(share):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 6_000, 400, np.uint64)) for _ in range(70)]
    pair_mask = rng.random((30, 40)) < share
    expected = [
        len(set(sets[i]) & set(sets[30 + j])) for i, j in zip(*np.nonzero(pair_mask))
    ]
    assert intersection_sizes(sets[:30], sets[30:], pair_mask).tolist() == expected


def test_join_matches_brute_force_when_buckets_span_many_tiles(
    spark, without_broadcasts
):
    texts = make_near_duplicate_corpus()
    joined_df = jaccard_join(documents(spark, texts), JaccardSettings(block_texts=20))
    assert sorted(collect_sorted_rows(joined_df)) == brute_force_deduplicate(
        dict(enumerate(texts))
    )


def test_deduplication_keeps_one_document_per_class(spark):
    texts = make_near_duplicate_corpus()
    deduped_df = drop_near_duplicates(
        documents(spark, texts), JaccardSettings(block_texts=20)
    )
    class_ids = {row[1] for row in brute_force_deduplicate(dict(enumerate(texts)))}
    assert sorted(collect_sorted_rows(deduped_df, "doc_id", "text")) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(class_ids)
    ]


def test_deduplication_prunes_most_pairs_in_hot_bucket_without_changing_classes(
    spark, monkeypatch
):
    texts = make_near_duplicate_corpus() + [
        apply_random_edits(generate_text(1, 120), seed, 1) for seed in range(100, 300)
    ]
    verify_spy = Mock(wraps=jaccard._verified_tiles)
    monkeypatch.setattr(jaccard, "_verified_tiles", verify_spy)
    deduped_df = drop_near_duplicates(
        documents(spark, texts), JaccardSettings(block_texts=16)
    )
    assert {doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")} == {
        row[1] for row in brute_force_deduplicate(dict(enumerate(texts)))
    }
    hot_buckets_df = verify_spy.call_args.args[-1].filter("blocks > 8")
    assert (
        0
        < hot_buckets_df.count()
        < 3 * hot_buckets_df.select("digest", "bucket").distinct().count()
    )


def make_tile(texts):
    """Build a single-block tile in which no pair of texts collided in any of the 30 earlier bands."""
    rows = [
        dict.fromkeys(("bucket", "low_block", "high_block", "block"), 0)
        | {
            "digest": i.to_bytes(2),
            "size": len(text.split()) - 4,
            "copies": 1,
            "earlier": [i] * 30,
            "text": text,
        }
        for i, text in enumerate(texts)
    ]
    return pa.RecordBatch.from_pylist(rows)


def test_verifying_full_tile_of_near_duplicates_uses_bounded_memory():
    prefix = " ".join(f"word{i}" for i in range(30))
    tile = make_tile([f"{prefix} end{doc_id}" for doc_id in range(1_024)])
    tracemalloc.start()
    try:
        result = list(jaccard._verify_candidate_pairs(JaccardSettings(), [tile]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result == [(doc_id.to_bytes(2), bytes(2), 1_023) for doc_id in range(1_024)]
    assert peak_bytes < 24 << 20


def test_shuffled_chains_in_large_tile_stay_connected():
    starts = [
        start for start in random.Random(0).sample(range(600), 600) if start % 100
    ]
    texts = [" ".join(f"word{i}" for i in range(start, start + 14)) for start in starts]
    result = jaccard._verify_candidate_pairs(JaccardSettings(), [make_tile(texts)])
    actual = [
        (int.from_bytes(digest), int.from_bytes(root), links, 0)
        for digest, root, links in result
    ]
    assert actual == brute_force_deduplicate(dict(enumerate(texts)))


def test_threshold_is_inclusive_and_short_texts_form_single_ngram(spark):
    letters = "a b c d e f g h i"
    texts = [
        letters,
        letters[:-2].upper(),
        letters[:-4],
        "two words",
        "Two\n words",
        "two words more",
    ]
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts)), "doc_id", "class_id", "n_links"
    ) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
    ]


def test_join_and_deduplication_handle_edge_case_rows(odd_docs):
    singletons = [(doc_id, doc_id, 0, 0) for doc_id in (1, 2, 3, 4, 6, 6, None)]
    assert collect_sorted_rows(jaccard_join(odd_docs)) == sorted(
        [*singletons, (5, 5, 1, 1), (5, 5, 1, 1)], key=repr
    )
    assert collect_sorted_rows(drop_near_duplicates(odd_docs)) == sorted(
        set(collect_sorted_rows(odd_docs)), key=repr
    )
    assert jaccard_join(odd_docs.limit(0)).isEmpty()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = create_local_frame(
        spark,
        [*zip(path, path[1:]), *((900, leaf) for leaf in range(100, 400)), (77, 77)],
        "a long, b long",
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 400), 900)
    ]
    assert sorted(collect_sorted_rows(connected_components(edges))) == expected


def test_near_duplicate_classes_query_matches_brute_force(spark, small_corpus):
    texts = dict(collect_sorted_rows(small_corpus.table("documents"), "doc_id", "text"))
    assert sorted(
        collect_sorted_rows(queries.near_duplicate_classes(spark, small_corpus.path))
    ) == brute_force_deduplicate(texts)
