"""An n-gram language model with Katz backoff, trained on the full corpus and stored in sharded tables.

Based on Katz, "Estimation of probabilities from sparse data for the language model component of a speech
recognizer" (1987). For a word w following a context h, where h' is h without its earliest word:

    P(w | h) = discounted(c(h w)) / c(h)   if h w was seen
             = backoff(h) * P(w | h')      otherwise

Counts up to 5 use Good-Turing discounting, and ``backoff(h)`` normalises P(. | h) to sum to 1. If
discounting frees no probability mass for a context, its count is incremented by one. The leftover
unigram mass is the probability of the unknown word. No n-grams are pruned.

Each order is a table sharded by context, so each backoff weight is computed within one task. Contexts
too frequent for one task are spread across all shards, and their partial sums are aggregated. Scoring
looks up each token in the tables from the lowest order to the highest, updating its running probability.
To avoid hot keys, a bounded number of each order's most frequent n-grams is replicated to every task.
"""

import json
import math
from dataclasses import dataclass, field
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from haulwatch.errors import SetupError
from haulwatch.llm import ngram_records as ngrams
from haulwatch.llm.frames import to_valid_text
from haulwatch.llm.parcels import PARCEL_SCHEMA, Records, Step
from haulwatch.llm.words import lookup_indices, hash_sequences
from haulwatch.session import (
    checkpoint,
    releasing_shuffles,
    new_scratch_path,
    get_shuffle_partitions,
)
from haulwatch.sources.files import Folder

DISCOUNTED_COUNTS = 5
# Absolute discount used when the counts of counts are too irregular for Good-Turing.
_FALLBACK_DISCOUNT = 0.5
# Log probabilities are rounded to multiples of this so that totals do not depend on summation order.
_LOG_GRAIN = 2.0**-34
_NULL_ID = -(2**63)
_SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class KatzSettings:
    """Model settings. Only ``order`` affects scores; each additional order costs about as much as the second.

    A shard covers about ``shard_tokens`` tokens, and a context whose count reaches an eighth of that is
    spread across shards. At most ``max_frequent`` n-grams per order are replicated to every task.
    """

    order: int = 2
    shard_tokens: int = 1 << 20
    max_frequent: int = 1 << 19

    def __post_init__(self) -> None:
        if min(self.order, self.shard_tokens, self.max_frequent) < 1:
            raise SetupError(
                "the order and the sizes of a language model must be at least 1"
            )


class _ShardLayout(NamedTuple):
    """The mapping from one order's n-grams to shards."""

    order: int
    shards: int
    spread_contexts: np.ndarray

    def shard_of(self, records: np.ndarray) -> np.ndarray:
        contexts = ngrams.context_hashes(records, self.order)
        is_spread = lookup_indices(contexts, self.spread_contexts) >= 0
        return np.where(
            is_spread, ngrams.gram_hashes(records, self.order), contexts
        ) % np.uint64(self.shards)


class _OrderMetadata(NamedTuple):
    """Per-order metadata sent to every task. The ``spread_*`` arrays align with ``layout.spread_contexts``."""

    layout: _ShardLayout
    discounts: np.ndarray
    spread_totals: np.ndarray
    spread_backoffs: np.ndarray
    frequent: np.ndarray

    def shard_to_ask(self, records: np.ndarray) -> np.ndarray:
        """Return each record's lookup shard. Frequent n-grams are salted, since any shard can serve them."""
        order = self.layout.order
        shards = self.layout.shard_of(records)
        is_frequent = (
            lookup_indices(
                ngrams.gram_hashes(records, order),
                ngrams.gram_hashes(self.frequent, order),
            )
            >= 0
        )
        hot_records = records[is_frequent]
        salted_hashes = hash_sequences(
            [hot_records["doc"].astype(np.uint64), *hot_records["gram"].T],
            len(hot_records),
        )
        shards[is_frequent] = salted_hashes % np.uint64(self.layout.shards)
        return shards

    def back_off(
        self, lower: Step, entries: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        """Apply one step of the backoff recursion. Unseen contexts have a backoff weight of 1."""
        order = self.layout.order
        entries = np.concatenate([entries, self.frequent])
        entry_indices = lookup_indices(
            ngrams.gram_hashes(records, order), ngrams.gram_hashes(entries, order)
        )
        contexts = np.concatenate(
            [ngrams.context_hashes(entries, order), self.layout.spread_contexts]
        )
        backoffs = np.concatenate([entries["backoff"], self.spread_backoffs, [1.0]])
        probability = backoffs[
            lookup_indices(ngrams.context_hashes(records, order), contexts)
        ] * lower(records)
        probability[entry_indices >= 0] = entries["probability"][
            entry_indices[entry_indices >= 0]
        ]
        records["probability"] = probability
        return records


class _Unigrams(NamedTuple):
    """Unigram statistics sent to every task. ``frequent`` holds word hashes and counts, ordered by rank."""

    frequent: Broadcast
    discounts: np.ndarray
    total: float
    unknown: float

    def counts(self, records: np.ndarray) -> np.ndarray:
        counts_by_rank = np.append(self.frequent.value[1], 0)
        return (
            records["word_count"]
            + counts_by_rank[np.minimum(records["gram"][:, 0], len(counts_by_rank) - 1)]
        )

    def probability_so_far(self, records: np.ndarray) -> np.ndarray:
        """Return each record's higher-order probability if set, otherwise its unigram probability."""
        counts = self.counts(records)
        unigram_probability = np.where(
            counts > 0,
            _apply_discounts(counts, self.discounts) / self.total,
            self.unknown,
        )
        return np.where(
            records["probability"] > 0, records["probability"], unigram_probability
        )


@dataclass
class KatzModel:
    """A model stored as Parquet tables under ``folder``, with its training token count and vocabulary size."""

    spark: SparkSession
    folder: str
    tokens: int = 0
    distinct_words: int = 0
    _levels: list[_OrderMetadata] = field(default_factory=list, repr=False)
    _unigrams: _Unigrams | None = field(default=None, repr=False)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: KatzSettings = KatzSettings(),
        folder: str | None = None,
        text: str = "text",
    ) -> "KatzModel":
        """Train on all rows of ``docs``, including duplicates, and write the model to a new ``folder``.

        ``folder`` defaults to a shared scratch path. A null or empty text counts as one end token. If there
        are no rows, every word is treated as unknown.
        """
        spark = docs.sparkSession
        model = cls(spark, folder or new_scratch_path(spark, "language-model"))
        texts = docs.select(
            lit(0).cast("long").alias("doc"), to_valid_text(text).alias("text")
        )
        with releasing_shuffles(spark):
            for _ in range(settings.order):
                model._fit_next_order(texts, settings)
        Folder(spark, model.folder).write_text(
            _SUMMARY_FILE, json.dumps({"order": settings.order})
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load the model written to ``folder`` by a completed ``fit``."""
        model = cls(spark, folder)
        for _ in range(
            json.loads(Folder(spark, folder).read_text(_SUMMARY_FILE))["order"]
        ):
            model._load_next_order()
        return model

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and two log10 probabilities of the whole text for each integer id.

        ``score`` comes from this model, and ``base_score`` from an add-one smoothed unigram baseline. A null
        or empty text counts as one end token. Rows with the same id, including null, are scored as separate
        texts and summed into one row. Other columns are ignored.
        """
        ids = coalesce(col(id_column).cast("long"), lit(_NULL_ID))
        scored = self._evaluated(
            docs.select(ids.alias("doc"), to_valid_text(text).alias("text")),
            len(self._levels),
        )
        num_partitions = get_shuffle_partitions(self.spark)
        sum_scores = partial(
            _sum_document_scores, self._unigrams, self.tokens + self.distinct_words + 1
        )
        sums = scored.map(sum_scores, ngrams.SUMS_DTYPE).reduced(
            lambda batch: hash_sequences([batch["doc"].astype(np.uint64)], len(batch))
            % np.uint64(num_partitions),
            ngrams.sum_by_doc,
        )
        scores = sums.to_frame(
            lambda batch: {
                name: batch[name].copy() for name in ngrams.SUMS_DTYPE.names
            },
            "doc long, n_tokens long, n_unknown long, base_score double, score double",
        )
        n_known = (col("n_tokens") - col("n_unknown")).alias("n_known")
        return scores.select(
            nullif("doc", lit(_NULL_ID)).alias(id_column),
            "n_tokens",
            n_known,
            "base_score",
            "score",
        )

    def _table(self, order: int) -> DataFrame:
        return self.spark.read.schema(PARCEL_SCHEMA).parquet(
            f"{self.folder}/order-{order}/table"
        )

    def _evaluated(
        self, texts: DataFrame, length: int, order: int | None = None
    ) -> Records:
        """Return each token's n-gram of size ``length`` and its probability using orders up to ``order``."""
        order = order or len(self._levels)
        level = self._levels[order - 1]
        unigrams = self._unigrams
        table = (self._table(order), ngrams.entry_dtype(order))
        if order > 1:
            back_off = partial(level.back_off, unigrams.probability_so_far)
            return self._evaluated(texts, length, order - 1).looked_up(
                level.shard_to_ask, *table, back_off
            )

        def read_occurrences(batches):
            return ngrams.iter_occurrences(length, unigrams.frequent.value[0], batches)

        # Counts of frequent words are broadcast, so only the remaining tokens need a table lookup.
        tokens = Records(ngrams.occurrence_dtype(length), (texts, read_occurrences))
        rare = tokens.map(
            lambda batch: batch.compress(batch["gram"][:, 0] >= ngrams.HASHED)
        )
        frequent = tokens.map(
            lambda batch: batch.compress(batch["gram"][:, 0] < ngrams.HASHED)
        )
        return frequent.union(
            rare.looked_up(level.layout.shard_of, *table, _with_word_counts)
        )

    def _fit_next_order(self, texts: DataFrame, settings: KatzSettings) -> None:
        order = len(self._levels) + 1
        hot_threshold = math.ceil(settings.shard_tokens / 8)
        num_shards = max(
            get_shuffle_partitions(self.spark),
            math.ceil(self.tokens / settings.shard_tokens),
        )
        if order == 1:
            layout = _ShardLayout(order, num_shards, hash_sequences([], 1))
            occurrences = Records(
                ngrams.occurrence_dtype(1), (texts, ngrams.word_counts)
            )
            lower = itemgetter("probability")
        else:
            layout = _ShardLayout(order, num_shards, self._hot_contexts(hot_threshold))
            occurrences = self._evaluated(texts, order)
            lower = self._unigrams.probability_so_far
        checkpointed = checkpoint(
            occurrences.reduced(layout.shard_of, ngrams.sum_by_gram).to_parcels(
                layout.shard_of
            )
        )
        counts = Records.in_parcels(checkpointed, occurrences.dtype)

        histogram, token_count = _count_histogram(counts)
        discounts = good_turing_discounts(histogram)
        totals, backoffs = _compute_backoff_normalisation(
            *_compute_spread_context_sums(counts, layout, discounts, lower)
        )
        level = _OrderMetadata(
            layout, discounts, totals, backoffs, np.zeros(0, ngrams.entry_dtype(order))
        )
        entries = counts.map(partial(_build_entries, level, lower)).to_parcels(
            layout.shard_of
        )
        entries.write.parquet(f"{self.folder}/order-{order}/table", compression="none")

        summary = {
            "tokens": token_count,
            "ngrams": sum(histogram.values()),
            "shards": num_shards,
            "frequent_from": max(
                _find_frequency_cutoff(histogram, settings.max_frequent),
                hot_threshold if order > 1 else 1,
            ),
            "discounts": discounts.tolist(),
            "spread_contexts": layout.spread_contexts.tolist(),
            "spread_totals": totals.tolist(),
            "spread_backoffs": backoffs.tolist(),
        }
        Folder(self.spark, self.folder).write_text(
            f"order-{order}/{_SUMMARY_FILE}", json.dumps(summary)
        )
        self._load_next_order()

    def _load_next_order(self) -> None:
        order = len(self._levels) + 1
        summary = json.loads(
            Folder(self.spark, self.folder).read_text(f"order-{order}/{_SUMMARY_FILE}")
        )
        layout = _ShardLayout(
            order, summary["shards"], np.array(summary["spread_contexts"], np.uint64)
        )
        stats = (
            np.array(summary[name])
            for name in ("discounts", "spread_totals", "spread_backoffs")
        )
        entries = Records.in_parcels(self._table(order), ngrams.entry_dtype(order))
        frequent = _select_frequent_entries(entries, summary["frequent_from"])
        self._levels.append(level := _OrderMetadata(layout, *stats, frequent))
        if order == 1:
            self.tokens, self.distinct_words = summary["tokens"], summary["ngrams"]
            ranked_words = self.spark.sparkContext.broadcast(
                (frequent["gram"][:, 0].copy(), frequent["count"].copy())
            )
            self._unigrams = _Unigrams(
                ranked_words,
                level.discounts,
                level.spread_totals[0],
                level.spread_backoffs[0],
            )

    def _hot_contexts(self, hot_threshold: int) -> np.ndarray:
        """Return the hashes of the hot n-grams of the highest fitted order, plus the start-of-text context."""
        order = len(self._levels)
        frequent = self._levels[-1].frequent
        start_context = hash_sequences(
            [ngrams.encode_words(ngrams.END, self._unigrams.frequent.value[0])] * order,
            1,
        )
        return np.union1d(
            ngrams.gram_hashes(frequent[frequent["count"] >= hot_threshold], order),
            start_context,
        )


def good_turing_discounts(histogram: dict[int, int]) -> np.ndarray:
    """Compute the discount ratios (fraction retained) for counts 0 to 6 from a count-of-counts histogram."""
    cutoff = DISCOUNTED_COUNTS + 1
    singletons = histogram.get(1, 0)
    correction = cutoff * histogram.get(cutoff, 0) / singletons if singletons else 1.0
    discounts = np.ones(cutoff + 1)
    for count in range(1, cutoff):
        turing_ratio = (
            (count + 1)
            * histogram.get(count + 1, 0)
            / (count * histogram.get(count, math.inf))
        )
        discount_ratio = (
            (turing_ratio - correction) / (1 - correction) if correction < 1 else 0.0
        )
        discounts[count] = (
            discount_ratio if 0 < discount_ratio < 1 else 1 - _FALLBACK_DISCOUNT / count
        )
    return discounts


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


def _count_histogram(counts: Records) -> tuple[dict[int, int], int]:
    """Return a histogram of n-gram counts, binned by their four most significant bits, and the total count."""

    def compute_partial_histogram(records: np.ndarray) -> dict:
        values, frequencies = np.unique(records["count"], return_counts=True)
        dropped_bits = np.maximum(np.frexp(values)[1] - 4, 0)
        return {
            "count": values >> dropped_bits << dropped_bits,
            "ngrams": frequencies,
            "tokens": values * frequencies,
        }

    partials = counts.to_frame(
        compute_partial_histogram, "count long, ngrams long, tokens long"
    )
    rows = partials.groupBy("count").sum("ngrams", "tokens").collect()
    return {count: frequency for count, frequency, _ in rows}, sum(
        tokens for *_, tokens in rows
    )


def _find_frequency_cutoff(histogram: dict[int, int], max_frequent: int) -> int:
    """Return the lowest count threshold that selects at most ``max_frequent`` n-grams."""
    cutoff = 2 * max(histogram, default=1)
    cumulative_ngrams = 0
    for count in sorted(histogram, reverse=True):
        cumulative_ngrams += histogram[count]
        if cumulative_ngrams > max_frequent:
            break
        cutoff = count
    return cutoff


def _select_frequent_entries(entries: Records, min_count: int) -> np.ndarray:
    def serialise_frequent(batch: np.ndarray) -> dict:
        return {"entries": pa.array([batch[batch["count"] >= min_count].tobytes()])}

    rows = (
        entries.to_frame(serialise_frequent, "entries binary")
        .filter("length(entries) > 0")
        .collect()
    )
    frequent = np.frombuffer(b"".join(row.entries for row in rows), entries.dtype)
    return frequent[np.lexsort([*frequent["gram"].T, -frequent["count"]])]


def _compute_context_sums(
    layout: _ShardLayout, discounts: np.ndarray, lower: Step, counts: np.ndarray
) -> tuple:
    """Return the start offset, ``spread_contexts`` index (or -1) and three sums for each context in a shard.

    The sums are its total count, the count freed by discounting, and its words' lower-order probability.
    """
    starts = ngrams.run_starts(counts["gram"].T[1:], len(counts))
    columns = (
        counts["count"],
        counts["count"] - _apply_discounts(counts["count"], discounts),
        lower(counts),
    )
    spread_indices = lookup_indices(
        ngrams.context_hashes(counts.take(starts), layout.order), layout.spread_contexts
    )
    return (
        starts,
        spread_indices,
        np.array([np.add.reduceat(column, starts) for column in columns]),
    )


def _compute_spread_context_sums(
    counts: Records, layout: _ShardLayout, discounts: np.ndarray, lower: Step
) -> np.ndarray:
    def compute_partial_sums(shard: np.ndarray) -> dict:
        _, indices, sums = _compute_context_sums(layout, discounts, lower, shard)
        return {
            "place": indices[indices >= 0],
            **dict(zip(("total", "freed", "lower"), sums[:, indices >= 0].copy())),
        }

    partials = counts.to_frame(
        compute_partial_sums, "place int, total double, freed double, lower double"
    )
    spread_indices, *sum_columns = (
        column.to_numpy()
        for column in partials.groupBy("place").sum("total", "freed", "lower").toArrow()
    )
    sums = np.zeros((len(sum_columns), len(layout.spread_contexts)))
    sums[:, spread_indices] = sum_columns
    return sums


def _compute_backoff_normalisation(
    total: np.ndarray, freed: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and the backoff weight that redistributes its leftover probability mass."""
    pseudocount = freed == 0
    return total + pseudocount, (freed + pseudocount) / (
        total + pseudocount
    ) / np.maximum(1 - lower, np.finfo(float).eps)


def _build_entries(
    level: _OrderMetadata, lower: Step, counts: np.ndarray
) -> np.ndarray:
    starts, spread_indices, sums = _compute_context_sums(
        level.layout, level.discounts, lower, counts
    )
    totals, backoffs = (
        np.repeat(
            np.where(spread_indices >= 0, global_values[spread_indices], local_values),
            np.diff(starts, append=len(counts)),
        )
        for local_values, global_values in zip(
            _compute_backoff_normalisation(*sums),
            (level.spread_totals, level.spread_backoffs),
        )
    )
    entries = np.zeros(len(counts), ngrams.entry_dtype(level.layout.order))
    entries["gram"], entries["count"], entries["backoff"] = (
        counts["gram"],
        counts["count"],
        backoffs,
    )
    entries["probability"] = _apply_discounts(counts["count"], level.discounts) / totals
    return entries


def _with_word_counts(entries: np.ndarray, records: np.ndarray) -> np.ndarray:
    records["word_count"] = np.append(entries["count"], 0)[
        lookup_indices(records["gram"][:, 0], entries["gram"][:, 0])
    ]
    return records


def _sum_document_scores(
    unigrams: _Unigrams, base_total: int, records: np.ndarray
) -> np.ndarray:
    counts = unigrams.counts(records)
    sums = np.zeros(len(records), ngrams.SUMS_DTYPE)
    sums["doc"], sums["n_tokens"], sums["n_unknown"] = records["doc"], 1, counts == 0
    probabilities = {
        "base_score": (counts + 1) / base_total,
        "score": unigrams.probability_so_far(records),
    }
    for name, probability in probabilities.items():
        sums[name] = np.rint(np.log10(probability) / _LOG_GRAIN) * _LOG_GRAIN
    return ngrams.sum_by_doc(sums)
