"""Sample a corpus to target weights by hierarchical token budgeting, using only DataFrame functions.

Documents are grouped into a hierarchy, such as domain, language and source. A node's capacity is its
token count times ``max_epochs``. The budget is allocated top-down: each node splits it among its children
by weight, capped at each child's capacity. A shortfall is therefore redistributed to siblings first, and
propagates to the parent level only when all siblings are at capacity.

Each leaf repeats its documents over successive epochs, each with its own seeded order, and contributes
the prefix of that sequence that fills its budget. Sampling only needs the cutoff hash (``draw``) in each
leaf's last epoch, so the texts are never sorted or shuffled for it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from haulwatch.errors import SetupError
from haulwatch.llm.frames import temp_column_name, to_valid_text, flatten_struct
from haulwatch.operators.joins import Lookup
from haulwatch.session import checkpoint


@dataclass(frozen=True, eq=False)
class Level:
    """One level of the hierarchy: its grouping column and the relative weights of its nodes.

    Weights are keyed by node name or by full path, such as ``("web", "en")``; a path takes precedence.
    Null names are treated as empty strings. Nodes with weight 0 are never sampled.
    """

    column: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration. ``total_tokens`` defaults to the token count of the corpus."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in self.levels
            for weight in (level.default_weight, *level.weights.values())
        ]
        numbers = (*weights, self.max_epochs, self.total_tokens or 0)
        if not self.levels or not all(0 <= number < float("inf") for number in numbers):
            raise SetupError(
                "a recipe needs a level, and numbers that are finite and not negative"
            )


def count_words(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(to_valid_text(text), lit(r"\S+"))


def plan_budgets(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None, text: str = "text"
) -> DataFrame:
    """Return each leaf's ``path``, its ``documents`` and ``tokens`` counts, and its integer token ``budget``.

    If the requested total exceeds the overall capacity, each leaf is allocated its full capacity.
    """
    leaves = _compute_leaf_budgets(
        docs.select(*_leaf_and_size_columns(recipe, tokens, text)).filter("size > 0"),
        recipe,
    )
    return leaves.select(
        array(_level_column_names(recipe)).alias("path"),
        "documents",
        "tokens",
        "budget",
    )


def mix(
    docs: DataFrame,
    recipe: Recipe,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document for each epoch in which it is sampled. Texts are not truncated.

    Adds or replaces ``epoch`` (zero-based), ``draw`` (the sort key within an epoch) and ``tokens_taken``.
    ``tokens_taken`` equals the document's ``tokens`` (its word count by default) unless the leaf's budget
    ends mid-document. Documents with no tokens, such as null or empty texts, are never sampled. Rows with
    the same id and text are sampled together and split the remaining budget evenly, rounded up.
    The result is independent of the input partitioning.
    """
    level_cols = _level_column_names(recipe)
    temp_col = temp_column_name()
    columns = [
        *_leaf_and_size_columns(recipe, tokens, text),
        xxhash64(id_column, text).alias("identity"),
    ]
    sizes = checkpoint(
        docs.select(*columns, monotonically_increasing_id().alias("row"))
    ).filter("size > 0")
    cutoffs = Lookup(
        _find_sampling_cutoffs(sizes, _compute_leaf_budgets(sizes, recipe), recipe),
        level_cols,
    )

    sized_docs = docs.select(
        struct("*").alias("document"), inline(array(struct(*columns)))
    ).filter("size > 0")
    tokens_taken_sql = "if(epoch = last_epoch AND draw = last_draw, least(last_tokens, size), size) AS tokens_taken"
    sampled = (
        cutoffs.join(sized_docs, spread_by="identity")
        .withColumn("epoch", expr("explode(sequence(0, last_epoch))"))
        .withColumn("draw", _sampling_hash(recipe, "epoch"))
        .filter("epoch < last_epoch OR draw <= last_draw")
        .select(
            "document.*",
            struct("epoch", "draw", expr(tokens_taken_sql)).alias(temp_col),
        )
    )
    return flatten_struct(sampled, temp_col)


def _level_column_names(recipe: Recipe) -> list[str]:
    return [f"name_{depth}" for depth in range(len(recipe.levels))]


def _leaf_and_size_columns(
    recipe: Recipe, tokens: Column | None, text: str
) -> list[Column]:
    size = count_words(text) if tokens is None else tokens
    return [
        *(
            to_valid_text(level.column).alias(name)
            for level, name in zip(recipe.levels, _level_column_names(recipe))
        ),
        size.cast("long").alias("size"),
    ]


def _sampling_hash(recipe: Recipe, epoch_col: str) -> Column:
    return xxhash64(lit(recipe.seed).cast("long"), epoch_col, "identity")


def _weight(level: Level, path_cols: list[str]) -> Column:
    keys = [[key] if isinstance(key, str) else list(key) for key in level.weights]
    weight_map = map_from_arrays(
        lit(keys).cast("array<array<string>>"),
        lit(list(map(float, level.weights.values()))),
    )
    by_path, by_name = (
        try_element_at(weight_map, array(key_cols))
        for key_cols in (path_cols, path_cols[-1:])
    )
    return coalesce(by_path, by_name, lit(float(level.default_weight)))


def _compute_leaf_budgets(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's token budget by allocating the total top-down, one level at a time."""
    level_cols = _level_column_names(recipe)
    weights = [
        _weight(level, level_cols[: depth + 1])
        for depth, level in enumerate(recipe.levels)
    ]
    leaves = sizes.groupBy(level_cols).agg(
        count("*").alias("documents"), F.sum("size").alias("tokens")
    )
    capacity = when(
        array_min(array(weights)) > 0, floor(col("tokens") * recipe.max_epochs)
    )
    leaves = checkpoint(leaves.withColumn("supply", capacity))

    total = (
        leaves.selectExpr("sum(tokens)").first()[0]
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    parents = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.filter("supply > 0")
            .groupBy(level_cols[: depth + 1])
            .agg(F.sum("supply").alias("supply"))
        )
        with_parent_budget = (
            nodes.join(parents, level_cols[:depth])
            if depth
            else nodes.withColumn("budget", lit(float(total or 0)))
        )
        parents = _allocate_child_budgets(
            with_parent_budget.withColumn("weight", weight), level_cols[: depth + 1]
        )
    return leaves.join(parents, level_cols, "left").withColumn(
        "budget", expr("bigint(round(coalesce(budget, 0)))")
    )


def _allocate_child_budgets(nodes: DataFrame, path_cols: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children using the water-filling algorithm.

    Children reach capacity in ascending order of ``supply / weight``. Each capped child raises the tokens
    per unit of weight available to the rest, so the final allocation rate is the maximum over that order.
    """
    sibling_window = f"PARTITION BY {', '.join([*path_cols[:-1], 'budget'])}"
    ordered_window = f"{sibling_window} ORDER BY supply / weight, {path_cols[-1]}"
    preceding_capacity = f"sum(supply) OVER ({ordered_window}) - supply"
    remaining_weight = f"sum(weight) OVER ({sibling_window} ORDER BY supply / weight DESC, {path_cols[-1]} DESC)"
    return nodes.withColumn(
        "per_weight", expr(f"(budget - ({preceding_capacity})) / {remaining_weight}")
    ).selectExpr(
        *path_cols,
        f"least(supply, weight * max(per_weight) OVER ({sibling_window})) AS budget",
    )


def _find_sampling_cutoffs(
    sizes: DataFrame, budgets: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return the cutoff (``last_epoch``, ``last_draw``, ``last_tokens``) for each leaf with a positive budget.

    For a leaf with n documents, the sampling hashes are range-bucketed into about sqrt(n) buckets.
    Cumulative sums run over the bucket totals, then over the documents in the bucket containing the cutoff.
    """
    level_cols = _level_column_names(recipe)
    last_epochs = budgets.filter("budget > 0").selectExpr(
        *level_cols,
        "int((budget - 1) div tokens) AS last_epoch",
        "(budget - 1) % tokens + 1 AS wanted",
        "63 - int(log2(documents) / 2) AS shift",
    )
    bucketed = (
        Lookup(last_epochs, level_cols)
        .join(sizes, spread_by="row")
        .withColumn("draw", _sampling_hash(recipe, "last_epoch"))
        .withColumn("draw_range", expr("shiftright(draw, shift)"))
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        preceding_tokens = f"sum(size) OVER (PARTITION BY {', '.join(level_cols)} ORDER BY {order_col}) - size"
        return (
            df.groupBy(*level_cols, "last_epoch", "wanted", order_col)
            .agg(F.sum("size").alias("size"), count("*").alias("copies"))
            .withColumn("wanted", expr(f"wanted - ({preceding_tokens})"))
            .filter("wanted BETWEEN 1 AND size")
        )

    cutoff_buckets = find_cutoff(bucketed, "draw_range").select(
        *level_cols, "draw_range", "wanted"
    )
    candidates = Lookup(cutoff_buckets, [*level_cols, "draw_range"]).join(
        bucketed.drop("wanted"), spread_by="row"
    )
    return find_cutoff(candidates, "draw").selectExpr(
        *level_cols,
        "last_epoch",
        "draw AS last_draw",
        "ceil(wanted / copies) AS last_tokens",
    )
