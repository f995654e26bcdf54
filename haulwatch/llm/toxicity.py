"""Toxicity scoring based on the clauses that ``abuse_grammar`` matches in each text.

Training learns two things from labelled documents in any language: a lexicon of insult words and stems,
and a calibration from clause weights to a probability. Scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from haulwatch.llm.abuse_grammar import (
    COMMON_INSULTS,
    STEM_LENGTHS,
    STEM_MARK,
    ClauseMatcher,
)
from haulwatch.llm.frames import temp_column_name, to_valid_text, add_computed_columns
from haulwatch.llm.learning import fit_logistic, sample_labels, sigmoid
from haulwatch.llm.minhash import Banding, band_hashes, hash_ngram_sets
from haulwatch.session import cached, collect_to_local_frame

# Calibration features: intercept, maximum clause weight, total clause weight and abuse density.
_FEATURE_EXPRESSIONS = (
    "1d",
    "least(coalesce(array_max(clauses.weight), 0d), 1d)",
    "log1p(abuse)",
    "log1p(abuse_density)",
)
# Added to every text length so that a low-weight clause does not inflate the density of a very short text.
_PADDING_CHARS = 200
# Used without labels: a targeted insult or threat scores as toxic, but an untargeted insult does not.
_DEFAULT_CALIBRATION = (-4.5, 5.5, 1.0, 0.25)
_COMMON_SEVERITY = 0.8
_RIDGE_PENALTY = 0.25

# Prior odds that a term is an insult, and the beta prior on an insult's toxic rate.
_INSULT_PRIOR_ODDS = 1e-4
_INSULT_BETA_PRIOR = (4, 1)
# A term's toxic rate must cover at least this fraction of the gap between the base rate and 1.
_MIN_ASSOCIATION = 0.25
_MIN_SEVERITY = 0.2

_DEDUP_NGRAM_SIZE = 5
_DEDUP_BANDING = Banding(bands=8, rows=3)


@dataclass(frozen=True)
class ToxicityModel:
    """The severity of each insult word or ``stem*``, and the logistic calibration coefficients."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, _COMMON_SEVERITY)
    )
    calibration: Sequence[float] = _DEFAULT_CALIBRATION


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model with up to ``max_terms`` learned terms on up to ``max_labelled`` labelled documents.

    Null labels are ignored, conflicting labels resolve to toxic, and repeated ids and near-duplicates count once.
    Falls back to the default English-only model unless both toxic and clean documents are present.
    """
    labelled = (
        docs.select(
            col(id_column).alias("id"), to_valid_text(text_column).alias("text")
        )
        .join(sample_labels(labels, id_column, label_column, max_labelled), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    with cached(labelled):
        sample = _drop_near_duplicates(labelled)
        if sample.select("label").distinct().count() < 2:
            return ToxicityModel()
        insults = _learn_insult_lexicon(sample, max_terms)
        features_df = match_clauses(sample, insults).selectExpr(
            "id", "label", f"array({', '.join(_FEATURE_EXPRESSIONS)}) AS evidence"
        )
        table = features_df.toArrow().sort_by("id")
    features = (
        table["evidence"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    calibration = fit_logistic(
        features,
        table["label"].to_numpy(),
        np.array(_DEFAULT_CALIBRATION),
        _RIDGE_PENALTY,
    )
    return ToxicityModel(insults, calibration.tolist())


def match_clauses(
    docs: DataFrame, insults: Mapping[str, float], text_column: str = "text"
) -> DataFrame:
    """Add ``clauses`` (start, end, weight), ``abuse`` (total weight) and ``abuse_density`` (per 1,000 characters)."""
    matcher = ClauseMatcher(insults)

    def match_batch(texts: pa.Array) -> tuple:
        values = texts.to_pylist()
        clauses = list(map(matcher.match, values))
        totals = np.array(
            [sum(clause.weight for clause in matches) for matches in clauses], float
        )
        return (
            clauses,
            totals,
            1000 * totals / np.add(list(map(len, values)), _PADDING_CHARS),
        )

    schema = "clauses array<struct<start: long, end: long, weight: double>>, abuse double, abuse_density double"
    return add_computed_columns(docs, to_valid_text(text_column), match_batch, schema)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``match_clauses`` columns and ``score``, the probability that a text is toxic.

    The score depends only on the text, which is never truncated. Null and empty texts score like any
    other text without an abusive clause, and duplicate rows get the same score.
    """
    logit = " + ".join(
        f"{weight}d * {term}"
        for weight, term in zip(model.calibration, _FEATURE_EXPRESSIONS, strict=True)
    )
    return match_clauses(docs, model.insults, text_column).withColumn(
        "score", expr(f"1 / (1 + exp(-({logit})))")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns unchanged."""
    struct_column = temp_column_name()
    packed = docs.select(
        struct("*").alias(struct_column), col(text_column).alias("text")
    )
    return (
        score_toxicity(packed, model)
        .filter(col("score") < threshold)
        .select(f"{struct_column}.*")
    )


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Keep a document only if it has the smallest id in each of its MinHash buckets.

    Otherwise every word of a heavily duplicated toxic text would look like an insult.
    """

    def compute_band_hashes(texts: pa.Array) -> tuple:
        return (
            list(
                band_hashes(
                    hash_ngram_sets(texts, _DEDUP_NGRAM_SIZE), _DEDUP_BANDING, seed=0
                )
            ),
        )

    hashed = add_computed_columns(
        labelled, col("text"), compute_band_hashes, "bands array<long>"
    )
    buckets = (
        hashed.select("id", explode("bands").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min("id").alias("id"))
    )
    canonical_ids = (
        buckets.groupBy("id").count().filter(col("count") >= _DEDUP_BANDING.bands)
    )
    # Safe to collect and broadcast: the number of ids is bounded by the sample size.
    return labelled.join(broadcast(collect_to_local_frame(canonical_ids)), "id", "semi")


def _learn_insult_lexicon(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn severities for the terms most associated with toxic documents, ranked by binomial likelihood ratio."""
    with cached(_term_counts(sample)) as counts:
        base_rate = counts.selectExpr(
            "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5d)"
        ).first()[0]
        llr_expr = f"toxic * ln(share / {base_rate}d) + coalesce(clean * ln((1 - share) / {1 - base_rate}d), 0)"
        top_terms = (
            counts.withColumn("share", expr("toxic / (toxic + clean)"))
            .filter(col("share") >= base_rate + _MIN_ASSOCIATION * (1 - base_rate))
            .orderBy(expr(llr_expr).desc(), "term")
            .take(max_terms)
        )
        common_terms = counts.filter(col("term").isin(COMMON_INSULTS)).collect()

    # Down-weight each common insult by how often it appears in documents labelled clean.
    insults = dict(ToxicityModel().insults)
    insults |= {
        row.term: _COMMON_SEVERITY * (row.toxic + 1) / (row.toxic + row.clean + 1)
        for row in common_terms
    }
    insults |= {
        row.term: max(
            insults.get(row.term, 0),
            _estimate_severity(row.toxic, row.clean, base_rate),
        )
        for row in top_terms
    }
    return {
        term: severity
        for term, severity in insults.items()
        if severity >= _MIN_SEVERITY
    }


def _term_counts(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each word. Stems sum the counts of their words."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0))
    stems = [
        f"if(length(word) >= {length}, left(word, {length}) || '{STEM_MARK}', NULL)"
        for length in STEM_LENGTHS
    ]
    return (
        sample.select("label", explode(words).alias("word"))
        .groupBy("word")
        .agg(expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean"))
        .selectExpr(
            "toxic", "clean", f"explode(array(word, {', '.join(stems)})) AS term"
        )
        .dropna()
        .groupBy("term")
        .agg(
            expr("sum(toxic) AS toxic"),
            expr("sum(clean) AS clean"),
            expr("count_if(toxic > 0) AS forms"),
        )
        .filter(f"forms > 1 OR NOT endswith(term, '{STEM_MARK}')")
    )


def _estimate_severity(n_toxic: int, n_clean: int, base_rate: float) -> float:
    """Return the posterior probability that a term is an insult, multiplied by its smoothed toxic rate.

    A neutral term's toxic rate is modelled as ``base_rate``, and an insult's as beta-distributed.
    """
    insult_loglik = _log_beta(
        n_toxic + _INSULT_BETA_PRIOR[0], n_clean + _INSULT_BETA_PRIOR[1]
    ) - _log_beta(*_INSULT_BETA_PRIOR)
    neutral_loglik = n_toxic * math.log(base_rate) + n_clean * math.log(1 - base_rate)
    return (
        float(sigmoid(math.log(_INSULT_PRIOR_ODDS) + insult_loglik - neutral_loglik))
        * n_toxic
        / (n_toxic + n_clean + 1)
    )


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
