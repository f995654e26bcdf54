import random

import pytest
from pyspark.sql.functions import avg

from haulwatch.llm import queries
from haulwatch.llm.abuse_grammar import ClauseMatcher
from haulwatch.llm.corpus import is_held_out
from haulwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from haulwatch.llm.transducers import Arc, Transducer, compose, build_automaton
from haulwatch.session import create_local_frame
from tests.llm.builders import documents, generate_text, collect_sorted_rows

# All insults and threats in this module are synthetic test data.
MATCHER = ClauseMatcher({"idiot": 0.8, "dimw*": 0.5})


def test_compose_chains_transducers_and_sums_path_weights():
    x_or_y = Transducer(0, lambda state, symbol: [Arc("x", 0, 0.5), Arc("y", 0, 0.25)])
    ends_in_y = Transducer(
        False, lambda state, symbol: [Arc(symbol, symbol == "y", 2.0)], float
    )
    assert build_automaton(compose(x_or_y, ends_in_y), "a").total_weight(
        [[("a", 1.0)], [("a", 0.1)]]
    ) == pytest.approx(1.5 * 0.05)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You're an IDIOT.", [0.8]),
        ("You are a complete idiot", [0.8 * 1.25]),
        ("What an idiot you are", [0.8]),
        ("The village idiot slept. You woke.", [0.8 * 0.6]),
        ("You dimwitted idiot", [0.5 + 0.8]),
        ("You aren’t an idiot", [0.8 * 0.1]),
        ("No, you idiot", [0.8]),
        ("Someone said you are an idiot", [0.8 * 0.25]),
        ('The note read "Go. You idiot." You idiot', [0.8 * 0.25, 0.8]),
        ('A stray " mark\nYou idiot', [0.8]),
        ("I'll kill you", [1.0]),
        ("I will never kill you", [0.1]),
        ("Smoking can kill you", [0.2]),
        ("You should kill the process", []),
        ("An idiotype is no antiidiot", []),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, weights):
    assert [clause.weight for clause in MATCHER.match(text)] == pytest.approx(weights)


def test_clause_offsets_are_in_code_points():
    text = "İİ 🙂 fine! You idiot; bye"
    assert [text[clause.start : clause.end] for clause in MATCHER.match(text)] == [
        " You idiot"
    ]


def test_untrained_model_drops_only_targeted_abuse(spark):
    texts = [
        "You idiot",
        "I will kill you",
        "You are no idiot",
        "They said you are an idiot",
        "A fine day",
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs,
        create_local_frame(
            spark, [(0, None), (None, 1), (4, 0)], "doc_id long, toxic int"
        ),
    )
    assert model == ToxicityModel() and collect_sorted_rows(
        drop_toxic(docs, model), "doc_id"
    ) == [(2,), (3,), (4,)]


def test_learns_toxic_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    toxic = [
        f"{generate_text(seed, 40)} zork{rng.choice('abcdef')}. zork{rng.choice('abcdef')}"
        for seed in range(30)
    ]
    texts = [
        *toxic,
        *["zorka zorkb with rare harmless company"] * 40,
        *(generate_text(seed, 40) for seed in range(100, 300)),
    ]
    labels = create_local_frame(
        spark,
        [(doc_id, int(doc_id < 70)) for doc_id in range(len(texts))],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(documents(spark, texts), labels)
    unseen = documents(
        spark,
        [f"{generate_text(1, 40)} zorky zorkz", "rare harmless company", "not zorka"],
    )
    assert collect_sorted_rows(drop_toxic(unseen, model), "doc_id") == [(1,), (2,)]


def test_toxicity_scoring_handles_edge_cases(spark, odd_docs):
    labels = create_local_frame(
        spark,
        [(1, 0), (2, 0), (4, 0), (5, 1), (5, 0), (6, None)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(odd_docs, labels)
    scores = collect_sorted_rows(score_toxicity(odd_docs, model), "doc_id", "score")
    assert len(scores) == odd_docs.count() and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert collect_sorted_rows(drop_toxic(odd_docs, model)) == collect_sorted_rows(
        odd_docs
    )
    assert drop_toxic(
        documents(spark, [generate_text(1, 200_000) + ". I will kill you"]),
        ToxicityModel(),
    ).isEmpty()
    assert score_toxicity(
        odd_docs.limit(0), fit_toxicity(odd_docs.limit(0), labels)
    ).isEmpty()


def test_document_toxicity_is_accurate_on_held_out_labels(spark, corpus):
    assert corpus.training_labels().filter(is_held_out()).isEmpty()
    held_out_df = (
        queries.document_toxicity(spark, corpus.path)
        .filter("held_out")
        .join(corpus.table("labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.85
