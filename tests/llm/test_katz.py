import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from haulwatch.llm import queries
from haulwatch.llm.katz import KatzModel, KatzSettings, good_turing_discounts
from tests.llm.builders import documents, generate_text, collect_sorted_rows

END_TOKEN = ""


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowercased), END_TOKEN]


class ReferenceKatzModel:
    """In-memory reference implementation of Katz backoff, following the recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        self.discounts = [
            good_turing_discounts(
                Counter(
                    n
                    for context, counts in self.followers.items()
                    if len(context) == length
                    for n in counts.values()
                )
            )
            for length in range(order)
        ]

    def grams(self, text):
        padded = [END_TOKEN] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    @cache
    def distribution(self, context):
        counts = self.followers[context]
        total = counts.total() + all(count > 5 for count in counts.values())
        probs = {
            word: count * self.discounts[len(context)][min(count, 6)] / total
            for word, count in counts.items()
        }
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        probs, backoff_weight = self.distribution(context)
        return probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))


def test_good_turing_discounts_match_hand_computed_values():
    # With 6 * n6 / n1 = 0.12, the discount ratio for a count of 1 is (2 * 300 / 1000 - 0.12) / 0.88.
    discounts = good_turing_discounts({1: 1000, 2: 300, 3: 150, 4: 120, 5: 40, 6: 20})
    assert discounts[1:] == pytest.approx(
        [0.48 / 0.88, 0.63 / 0.88, 2.5 / 3, (200 / 480 - 0.12) / 0.88, 0.48 / 0.88, 1]
    )
    assert good_turing_discounts({})[1:3] == pytest.approx([0.5, 0.75])


@pytest.mark.parametrize(
    "settings", [KatzSettings(1, 64, 5), KatzSettings(2), KatzSettings(3, 256, 20)]
)
def test_scores_match_reference_regardless_of_partitioning(spark, folder, settings):
    texts = [
        f"Hot pair {generate_text(seed, 60, 400)} hot PAIR" for seed in range(90)
    ] + ["", "solo"]
    KatzModel.fit(documents(spark, texts[20:]), settings, folder)
    scored = (
        KatzModel.load(spark, folder)
        .score(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(map(ReferenceKatzModel(texts[20:], settings.order).score, texts)), abs=1e-7
    )


def test_probabilities_sum_to_one_for_every_context():
    model = ReferenceKatzModel(
        [generate_text(seed, 50, 60) for seed in range(40)] + ["only ever so"] * 9, 3
    )
    words = [*model.followers[()], "unknown"]
    for context in [*model.followers, ("never", "seen")]:
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1, abs=1e-12
        )


def test_scores_edge_case_rows_and_sums_by_doc_id(odd_docs):
    rows = odd_docs.collect()
    reference = ReferenceKatzModel([row.text for row in rows], 2)
    expected = Counter()
    for row in rows:
        expected[row.doc_id] += reference.score(row.text)
    model = KatzModel.fit(odd_docs)
    scored = model.score(odd_docs).collect()
    assert {row.doc_id: row.score for row in scored} == pytest.approx(expected)
    assert {row.doc_id: row.n_tokens for row in scored} == {
        1: 1,
        2: 1,
        3: 1,
        4: 150_001,
        5: 82,
        6: 62,
        None: 5,
    }
    assert model.score(odd_docs.limit(0)).isEmpty()


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    docs = documents(spark, ["two words"])
    assert collect_sorted_rows(KatzModel.fit(docs.limit(0)).score(docs)) == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_likelihood_query_reports_add_one_baseline_and_outperforms_it_on_held_out_docs(
    spark, corpus
):
    tokens = {
        row.doc_id: tokenize(row.text) for row in corpus.table("documents").collect()
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    result = queries.document_likelihoods(spark, corpus.path).collect()
    assert sorted(row.doc_id for row in result) == sorted(tokens)
    for row in result:
        training_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(training_counts),
            sum(map(bool, training_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (total + len(counts) + 1)) for n in training_counts
            ),
            rel=1e-10,
        )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
