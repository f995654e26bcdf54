"""Score document quality with hierarchical empirical Bayes, combining text scores with site-level priors.

A classifier predicts the probability that each document is high quality. These scores are summed by path
and by host, and a nested ANOVA over all documents estimates the variance between hosts and between paths
within a host. Each host's posterior is shrunk toward the global mean and each path's toward its host's,
with stronger shrinkage for smaller groups. The model follows Jewell, "The use of collateral data in
credibility theory: a hierarchical model" (1975). The path's *leave-one-out* posterior then replaces the
global mean as the document's prior.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from haulwatch.llm.frames import to_valid_text, add_computed_columns
from haulwatch.llm.learning import fit_logistic, sample_labels, sigmoid
from haulwatch.llm.text_features import FEATURES, extract_text_features
from haulwatch.operators.joins import Lookup, join_group_values
from haulwatch.session import checkpoint

_KNOTS = np.linspace(0, 1, 9)
_RIDGE = 0.1
# Text and site probabilities are clipped to [epsilon, 1 - epsilon] to cap their confidence.
_TEXT_EPSILON = 1e-6
_SITE_EPSILON = 0.01
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Logistic regression on a piecewise linear function of each of the text's ``FEATURES``."""

    knots: list[np.ndarray]
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality. Texts with no words score near zero."""
        features = extract_text_features(texts)
        has_words = features[:, FEATURES.index("log_words")] > 0
        return (
            sigmoid(_piecewise_linear_basis(features, self.knots) @ self.weights)
            * has_words
        ).clip(_TEXT_EPSILON, 1 - _TEXT_EPSILON)


class Priors(NamedTuple):
    """Global mean quality and its variance components: between hosts, between a host's paths, and within paths."""

    mean: float
    between_hosts: float
    between_paths: float
    within_paths: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labelled: int = 50_000,
) -> QualityClassifier:
    """Fit a classifier on up to ``max_labelled`` labelled documents. With none, any text with words scores 0.5.

    Null labels are ignored, ids are deduplicated, and conflicting labels resolve to high quality.
    """
    sample = docs.select(col(id_column).alias("id"), col(text).alias("text")).join(
        sample_labels(labels, id_column, label, max_labelled), "id"
    )
    with_features = add_computed_columns(
        sample,
        to_valid_text("text"),
        lambda texts: (list(extract_text_features(texts)),),
        "features array<double>",
    )
    training_data = (
        with_features.groupBy("id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(training_data), len(FEATURES))
    )
    targets = training_data["label"].to_numpy()

    # Compute knots per class so that the minority class gets the same resolution as the majority class.
    quantiles = [
        np.quantile(features[targets == class_label], _KNOTS, axis=0)
        for class_label in np.unique(targets)
    ]
    knots = list(map(np.unique, np.vstack([np.zeros(len(FEATURES)), *quantiles]).T))
    design_matrix = _piecewise_linear_basis(features, knots)
    return QualityClassifier(
        knots,
        fit_logistic(design_matrix, targets, np.zeros(design_matrix.shape[1]), _RIDGE),
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
    id_column: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Score each row of ``docs``, returning its id and the output columns of ``shrink_toward_sites``.

    Each text is read once, in full, and only its score is shuffled. Null hosts and paths are treated as
    empty strings, null or empty texts as low quality, and duplicate rows as separate documents.
    """
    normalized = docs.select(
        id_column,
        to_valid_text(host).alias("host"),
        to_valid_text(path).alias("path"),
        to_valid_text(text).alias("text"),
    )
    scored = add_computed_columns(
        normalized,
        col("text"),
        lambda texts: (classifier.probabilities(texts),),
        "text_score double",
    )
    return shrink_toward_sites(scored.drop("text"))


def shrink_toward_sites(scored: DataFrame) -> DataFrame:
    """Add ``host_score``, ``path_score`` and ``score`` to rows with ``host``, ``path`` and ``text_score``.

    ``host_score`` and ``path_score`` are the leave-one-out posterior mean quality of the host and path.
    ``score`` is the row's posterior, which equals ``text_score`` if sites differ only by sampling noise.
    """
    docs = checkpoint(scored.withColumn("_row", monotonically_increasing_id()))
    path_stats = checkpoint(
        docs.groupBy("host", "path").agg(
            expr("count(*) AS row_count"), expr("sum(text_score) AS _good")
        )
    )
    prior = _estimate_priors(docs, path_stats)

    def precision_weighted_sql(value: str, doc_count: str) -> str:
        """Build SQL that scales a path's count or sum so that the count becomes the precision of the path's mean."""
        return f"({value}) / (({doc_count}) * {prior.between_paths}d + {prior.within_paths}d)"

    precision = precision_weighted_sql("row_count", "row_count")
    evidence = precision_weighted_sql("_good", "row_count")
    host_stats = path_stats.groupBy("host").agg(
        expr(f"sum({precision}) AS _precision"), expr(f"sum({evidence}) AS _evidence")
    )
    site_stats = Lookup(host_stats, ["host"]).join(path_stats, spread_by="path")

    loo_precision = precision_weighted_sql("row_count - 1", "row_count - 1")
    loo_evidence = precision_weighted_sql("_good - text_score", "row_count - 1")
    host_score = (
        f"({prior.mean}d + {prior.between_hosts}d * (_evidence - {evidence} + {loo_evidence}))"
        f" / (1 + {prior.between_hosts}d * (_precision - {precision} + {loo_precision}))"
    )
    path_score = f"host_score + {prior.between_paths}d * ({loo_evidence} - {loo_precision} * host_score)"
    odds_ratio = f"{_clipped_odds_sql('path_score', _SITE_EPSILON)} / {_clipped_odds_sql(f'{prior.mean}d', _SITE_EPSILON)}"
    return (
        join_group_values(docs, site_stats, ["host", "path"], spread_by="_row")
        .withColumn("host_score", expr(host_score))
        .withColumn("path_score", expr(path_score))
        .withColumn(
            "score",
            expr(
                f"1 - 1 / (1 + {_clipped_odds_sql('text_score', _TEXT_EPSILON)} * {odds_ratio})"
            ),
        )
        .select(*scored.columns, "host_score", "path_score", "score")
    )


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def extract_section(url: Column | str) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a root-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _estimate_priors(docs: DataFrame, path_stats: DataFrame) -> Priors:
    """Estimate priors by method of moments for an unbalanced two-level design, clipping negative estimates to 0."""
    count, mean, variance = docs.selectExpr(
        "count(*)", "avg(text_score)", "var_pop(text_score)"
    ).first()
    if not count:
        return Priors(0.5, 0.0, 0.0, _MIN_VARIANCE)
    host_stats = path_stats.groupBy("host").agg(
        expr("count(*) AS paths"),
        expr("sum(row_count) AS documents"),
        expr("sum(pow(row_count, 2)) AS pairs"),
        expr(f"sum(pow(_good - row_count * {mean}d, 2) / row_count) AS path_squares"),
        expr(
            f"pow(sum(_good - row_count * {mean}d), 2) / sum(row_count) AS host_squares"
        ),
    )
    total = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(path_squares) AS path_squares",
        "sum(host_squares) AS host_squares",
        "sum(pairs / documents) AS path_sizes",
        f"sum(pairs) / {count} AS path_size",
        f"sum(pow(documents, 2)) / {count} AS host_size",
    ).first()

    def estimate_variance(excess: float, scale: float) -> float:
        return max(excess / scale, 0.0) if scale > 0.5 else 0.0

    # With one document per path, path variance is confounded with document variance; likewise for hosts.
    anova_levels = [
        (total.path_squares, total.paths),
        (total.host_squares, total.hosts),
        (0.0, 0),
    ]
    explained_squares, num_groups = next(
        level for level in anova_levels if level[1] < count
    )
    within_paths = max(
        estimate_variance(count * variance - explained_squares, count - num_groups),
        _MIN_VARIANCE,
    )
    path_excess = (
        total.path_squares
        - total.host_squares
        - (total.paths - total.hosts) * within_paths
    )
    between_paths = estimate_variance(path_excess, count - total.path_sizes)
    host_excess = (
        total.host_squares
        - (total.hosts - 1) * within_paths
        - (total.path_sizes - total.path_size) * between_paths
    )
    return Priors(
        mean,
        estimate_variance(host_excess, count - total.host_size),
        between_paths,
        within_paths,
    )


def _clipped_odds_sql(probability: str, epsilon: float) -> str:
    return f"(1 / (1 - least(greatest({probability}, {epsilon}d), {1 - epsilon}d)) - 1)"


def _piecewise_linear_basis(
    features: np.ndarray, knots: list[np.ndarray]
) -> np.ndarray:
    """Build a design matrix with an intercept and a 0-to-1 ramp for each knot interval of each feature."""
    ramps = [
        ((values[:, None] - feature_knots[:-1]) / np.diff(feature_knots)).clip(0, 1)
        for values, feature_knots in zip(features.T, knots)
    ]
    return np.hstack([np.ones((len(features), 1)), *ramps])
