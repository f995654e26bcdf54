from collections import Counter

import pytest
from pyspark.sql.functions import lit

from haulwatch.errors import SetupError
from haulwatch.llm import queries
from haulwatch.llm.corpus import CURATED_SOURCES, DOMAIN_WEIGHTS
from haulwatch.llm.mixing import Level, Recipe, mix, plan_budgets
from haulwatch.session import create_local_frame
from tests.llm.builders import collect_sorted_rows

LEVELS = [
    Level("domain", {"web": 3}),
    Level("lang", {"xx": 0, ("books", "de"): 3, "de": 1}),
    Level("source"),
]
SUPPLY = {
    ("web", "en", "big"): 5_000,
    ("web", "en", "tiny"): 100,
    ("web", "de", "small"): 400,
    ("web", "xx", "junk"): 900,
    ("books", "en", "old"): 1_000,
    ("books", "de", "old"): 1_000,
}


@pytest.fixture(scope="module")
def docs(spark):
    records = [
        (*leaf, "word " * size)
        for leaf, tokens in SUPPLY.items()
        for size in (3, 17) * (tokens // 20)
    ]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    return create_local_frame(
        spark,
        rows,
        "doc_id long, domain string, lang string, source string, text string",
    )


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (400, [75, 75, 150, 0, 25, 75]),
        # The "tiny" source is exhausted, so its shortfall is reallocated only to its sibling.
        (800, [200, 100, 300, 0, 50, 150]),
        # German web text is exhausted, so its shortfall is reallocated to English in the same domain.
        (4_000, [2_500, 100, 400, 0, 250, 750]),
        # The books domain exceeds its 25% share only once the entire web domain is exhausted.
        (7_400, [5_000, 100, 400, 0, 900, 1_000]),
        (99_000, [5_000, 100, 400, 0, 1_000, 1_000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(docs, total, expected):
    budgets = {
        tuple(row.path): row.budget
        for row in plan_budgets(docs, Recipe(LEVELS, total)).collect()
    }
    assert [budgets[leaf] for leaf in SUPPLY] == expected


def test_each_leaf_fills_its_budget_exactly_in_seeded_epoch_order(
    docs, without_broadcasts
):
    recipe = Recipe(LEVELS, 6_001, max_epochs=2.5, seed=7)
    columns = ("doc_id", "epoch", "tokens_taken")
    remaining = {
        tuple(row.path): row.budget for row in plan_budgets(docs, recipe).collect()
    }
    expected = []
    for row in (
        mix(docs, Recipe(LEVELS, 10**9, max_epochs=3, seed=7))
        .orderBy("epoch", "draw")
        .collect()
    ):
        if tokens_taken := min(row.tokens_taken, remaining[row[1:4]]):
            remaining[row[1:4]] -= tokens_taken
            expected.append((row.doc_id, row.epoch, tokens_taken))
    assert not any(remaining.values()) and {row[1] for row in expected} == {0, 1, 2}
    assert sorted(
        collect_sorted_rows(mix(docs.repartition(5), recipe), *columns)
    ) == sorted(expected)


def test_mix_varies_by_seed_and_accepts_custom_token_counts(docs):
    sample_a, sample_b = (
        set(
            collect_sorted_rows(
                mix(docs, Recipe(LEVELS, 160, seed=seed), tokens=lit(2)), "doc_id"
            )
        )
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 80 and len(sample_a & sample_b) < 60


def test_handles_edge_case_rows_and_rejects_negative_weights(odd_docs):
    recipe = Recipe([Level("lang"), Level("source")])
    mixed_df = mix(odd_docs, recipe)
    assert sorted(mixed_df.columns) == sorted([*odd_docs.columns, "tokens_taken"])
    expected = [(4, 150_000), (5, 40), (5, 40), (6, 30), (6, 30), (None, 4)]
    assert collect_sorted_rows(mixed_df, "doc_id", "tokens_taken", "size") == [
        (*row, "extra") for row in expected
    ]
    assert mix(odd_docs.limit(0), recipe).isEmpty()
    with pytest.raises(SetupError):
        Recipe([Level("lang", {"en": -1})])


def test_source_mixture_query_matches_domain_weights(spark, corpus):
    domain_by_source = {
        source: name for name, sources in CURATED_SOURCES.items() for source in sources
    }
    tokens = Counter()
    for row in queries.source_mixture(spark, corpus.path).collect():
        tokens[domain_by_source.get(row.source, "web")] += row.tokens_taken
    assert {
        name: count / tokens.total() for name, count in tokens.items()
    } == pytest.approx(DOMAIN_WEIGHTS, abs=1e-4)
