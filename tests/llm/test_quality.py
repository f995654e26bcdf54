import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from haulwatch.llm import queries
from haulwatch.llm.learning import fit_logistic, sample_labels
from haulwatch.llm.quality import (
    fit_classifier,
    extract_host,
    score_quality,
    extract_section,
    shrink_toward_sites,
)
from haulwatch.session import create_local_frame
from tests.llm.builders import collect_sorted_rows


def apply_site_shrinkage(spark, rows):
    df = create_local_frame(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id long, host string, path string, text_score double",
    )
    return shrink_toward_sites(df).orderBy("id").collect()


def test_logistic_regression_recovers_log_odds():
    features = np.array([[1, 0]] * 4 + [[1, 1]] * 4)
    labels = np.array([0, 0, 0, 1, 0, 1, 1, 1])
    assert fit_logistic(features, labels, np.zeros(2), 1e-9) == pytest.approx(
        [np.log(1 / 3), np.log(9)], abs=1e-4
    )


def test_label_sample_is_bounded_and_deterministic(spark):
    labels = spark.range(500).selectExpr("id AS doc_id", "id % 2 AS quality")
    first, second = (
        collect_sorted_rows(sample_labels(df, "doc_id", "quality", 20))
        for df in (labels, labels.repartition(3))
    )
    assert len(first) == 20 and first == second


def test_balanced_design_posteriors_match_best_linear_predictor(spark):
    scores = np.array([0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9])
    hosts = np.arange(8) // 4
    paths = np.arange(8) // 2
    # The mean squares are 0.005 within paths, 0.04 between paths and 0.5 between hosts.
    residual_var = 0.005
    path_var = (0.04 - 0.005) / 2
    host_var = (0.5 - 0.04) / 4
    site_cov = host_var * np.equal.outer(hosts, hosts) + path_var * np.equal.outer(
        paths, paths
    )
    for row in apply_site_shrinkage(
        spark, zip(map(str, hosts), map(str, paths), scores.tolist())
    ):
        others = np.arange(8) != row.id
        prior = 0.5 + site_cov[row.id, others] @ np.linalg.solve(
            site_cov[others][:, others] + residual_var * np.eye(7), scores[others] - 0.5
        )
        assert row.path_score == pytest.approx(prior)
        assert row.score == pytest.approx(
            prior
            * row.text_score
            / (prior * row.text_score + (1 - prior) * (1 - row.text_score))
        )


def test_neutral_score_shrinks_toward_site_mean_by_sample_size(
    spark, without_broadcasts
):
    rng = random.Random(0)
    site_stats = {
        ("good", "news"): (0.95, 600),
        ("good", "ads"): (0.1, 60),
        ("spam", "a"): (0.05, 99),
        ("spam", "b"): (0.05, 99),
    }
    site_stats |= {
        (f"host{host}", path): (0.95, 30) for host in range(6) for path in "ab"
    } | {("sparse", "a"): (0.0, 1)}
    rows = [
        (*site, 0.98 if rng.random() < rate else 0.02)
        for site, (rate, count) in site_stats.items()
        for _ in range(count)
    ]
    test_sites = [
        ("good", "news"),
        ("unseen", "a"),
        ("sparse", "a"),
        ("spam", "a"),
        ("good", "ads"),
        ("spam", "unseen"),
    ]
    news, unseen, sparse, spam, ads, new_path = (
        row.score
        for row in apply_site_shrinkage(
            spark, [(*site, 0.5) for site in test_sites] + rows
        )[:6]
    )
    assert (
        news > 0.7
        and unseen == pytest.approx(0.5)
        and spam < sparse < 0.5
        and ads < 0.2
        and spam < new_path < 0.5
    )


def test_scores_are_unchanged_without_between_site_variance(spark):
    rows = apply_site_shrinkage(
        spark,
        [
            (host, path, score)
            for host in "abc"
            for path in "xy"
            for score in (0.2, 0.9)
        ],
    )
    assert [row.score for row in rows] == pytest.approx(
        [row.text_score for row in rows]
    )


def test_extracts_host_and_section_from_url(spark):
    urls = create_local_frame(
        spark,
        [
            ("https://WWW.Example.org:8/en/7?x=/y/",),
            ("http://example.org/7",),
            ("no url",),
            (None,),
        ],
        "url string",
    )
    assert list(
        map(tuple, urls.select(extract_host("url"), extract_section("url")).collect())
    ) == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_quality_scoring_handles_edge_cases(spark, odd_docs):
    labels = create_local_frame(
        spark,
        [(1, 0), (4, 1), (5, 1), (5, 0), (6, None), (None, 1)],
        "doc_id long, quality int",
    )
    scores = collect_sorted_rows(
        score_quality(odd_docs, fit_classifier(odd_docs, labels), "source", "lang"),
        "doc_id",
        "score",
    )
    assert len(scores) == odd_docs.count() and all(0 < score < 1 for _, score in scores)
    assert [score >= 0.5 for _, score in scores[:6]] == [False] * 3 + [True] * 3

    untrained = fit_classifier(odd_docs, labels.limit(0))
    assert collect_sorted_rows(
        score_quality(odd_docs.filter("doc_id = 4"), untrained, "source", "lang"),
        "score",
    ) == [(0.5,)]
    assert score_quality(odd_docs.limit(0), untrained, "source", "lang").isEmpty()


def test_document_quality_is_accurate_on_held_out_labels(spark, corpus):
    held_out_df = (
        queries.document_quality(spark, corpus.path)
        .filter("held_out")
        .join(corpus.table("labels"), "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[0] <= 0.15 and positive_rates[1] >= 0.98


def test_every_page_is_scored_under_its_own_host(spark, corpus):
    urls = dict(collect_sorted_rows(corpus.table("pages"), "page_id", "url"))
    scored = queries.page_quality(spark, corpus.path).collect()
    assert sorted(row.page_id for row in scored) == sorted(urls)
    assert all(f"{row.host}/{row.path}" in urls[row.page_id].lower() for row in scored)
    assert 0.5 < np.mean([row.score >= 0.5 for row in scored]) < 1
