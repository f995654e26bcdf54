"""Scoring with a frozen model: nearest center, distance, threshold and verdict.

The model becomes constants and the distances plain arithmetic on them, so scoring takes no shuffle
and runs at nearly the speed of the scan. The same code scores batches and streams.
"""

from collections.abc import Callable, Hashable, Mapping
from itertools import chain

from pyspark.sql import DataFrame

from haulwatch.errors import ModelError
from haulwatch.model import (
    ALERT_PERCENT,
    MAX_PROTOCOL_CLUSTER_PAIRS,
    THRESHOLD_PERCENTS,
    Cluster,
    Model,
)
from haulwatch.operators.slots import Slots, constant_at

# One model, or several keyed by the value that their rows have in a column, by default ``protocol``.
Models = Model | Mapping[Hashable, Model]

# The anomaly rule. Both comparisons are strict, and unusually fast counts as much as slow.
IS_ANOMALY = "distance > threshold AND distance > 0"

_STATUS = f"""
    CASE WHEN cluster_id IS NULL THEN 'unknown_protocol'
         WHEN threshold IS NULL THEN 'no_threshold'
         WHEN {IS_ANOMALY} THEN 'anomaly'
         ELSE 'normal' END
"""


def score(
    rows: DataFrame, models: Models, by: str | None = None, percent: int = ALERT_PERCENT
) -> DataFrame:
    """Add ``cluster_id``, ``distance``, ``threshold``, ``status`` and ``is_flagged``.

    A transfer that the model cannot judge is flagged too: as ``unknown_protocol``, or as
    ``no_threshold`` if its cluster had no training rows. Rows that are not scorable pass through
    with a meaningless verdict.
    """
    space = ClusterSpace(models, by)
    return (
        space.with_nearest(rows, keep_unknown=True)
        .selectExpr(
            *_quote_columns(rows),
            f"if(is_known, {space.cluster_id()}, NULL) AS cluster_id",
            "if(is_known, distance, NULL) AS distance",
            f"if(is_known, {space.threshold(percent)}, NULL) AS threshold",
        )
        .selectExpr("*", f"{_STATUS} AS status", f"{_STATUS} != 'normal' AS is_flagged")
    )


def assign(rows: DataFrame, models: Models, by: str | None = None) -> DataFrame:
    """The rows whose protocol the model knows, with their ``cluster_id`` and ``distance``."""
    space = ClusterSpace(models, by)
    placed = space.with_nearest(rows)
    return placed.selectExpr(
        *_quote_columns(rows), f"{space.cluster_id()} AS cluster_id", "distance"
    )


class ClusterSpace:
    """The centers of one or several models as SQL, for placing rows among them.

    Clusters are addressed by their index in order of id. A model with fewer clusters than another
    repeats its last one, which as the later of two equals is never anyone's nearest.
    """

    def __init__(self, models: Models, by: str | None = None) -> None:
        models = {None: models} if isinstance(models, Model) else models
        self._slots = Slots({key: model.scaler for key, model in models.items()}, by)
        self.k = max((len(model.clusters) for model in models.values()), default=1)
        if len(self._slots.pairs) * self.k > MAX_PROTOCOL_CLUSTER_PAIRS:
            raise ModelError(
                f"{self.k:,} clusters of so many protocols are too many to send to tasks"
            )
        self._squared_columns = [f"squared_{index}" for index in range(self.k)]
        self._clusters = [self._padded(model.clusters) for model in models.values()]
        terms = {
            key: model.scaler.protocol_terms(model.centers).tolist()
            for key, model in models.items()
        }
        self._terms = [
            self._padded(terms[key][position]) for key, position in self._slots.pairs
        ]

    def with_nearest(self, rows: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add what ``Slots.locate`` adds, the index of the ``nearest`` cluster and its ``distance``."""
        return self.place(self._slots.locate(rows, keep_unknown))

    def place(self, located: DataFrame) -> DataFrame:
        """``with_nearest`` for rows that have the ``LOCATED_COLUMNS`` of the same scalers already."""
        measured = self._with_squared_distances(located)
        return _with_nearest_center(
            measured, self._squared_columns, "nearest", "distance"
        )

    def with_rival(self, rows: DataFrame) -> DataFrame:
        """Like ``with_nearest``, and add the second nearest as ``rival`` and ``rival_distance``."""
        others = [
            f"if(nearest = {i}, NULL, {name})"
            for i, name in enumerate(self._squared_columns)
        ]
        return _with_nearest_center(
            self.with_nearest(rows), others, "rival", "rival_distance"
        )

    def of_cluster(
        self,
        value: Callable[[Cluster], float | None],
        index: str = "nearest",
        kind: str = "double",
    ) -> str:
        """SQL for a ``value`` of the cluster at ``index`` in the row's model."""
        return constant_at(
            f"scope * {self.k} + {index}", map(value, chain(*self._clusters)), kind
        )

    def cluster_id(self, index: str = "nearest") -> str:
        """SQL for the id of the cluster at ``index``."""
        return self.of_cluster(lambda cluster: cluster.cluster_id, index, "bigint")

    def threshold(self, percent: int = ALERT_PERCENT) -> str:
        """SQL for the nearest cluster's threshold, which is null if it had no training rows."""
        if percent not in THRESHOLD_PERCENTS:
            raise ValueError(
                f"models keep thresholds only at the percents {THRESHOLD_PERCENTS}"
            )
        return self.of_cluster(lambda cluster: cluster.thresholds.get(percent))

    def protocol_term(self) -> str:
        """SQL for what the protocol dimensions add to the squared distance to the nearest center."""
        return constant_at(f"slot * {self.k} + nearest", chain(*self._terms))

    def _with_squared_distances(self, located: DataFrame) -> DataFrame:
        squares = []
        for index, name in enumerate(self._squared_columns):
            term = self._slots.constant(terms[index] for terms in self._terms)
            centers = [clusters[index].center for clusters in self._clusters]
            size = f"(scaled_size - {constant_at('scope', (center[-2] for center in centers))})"
            time = f"(scaled_time - {constant_at('scope', (center[-1] for center in centers))})"
            squares.append(f"{term} + {size} * {size} + {time} * {time} AS {name}")
        return located.selectExpr("*", *squares)

    def _padded(self, per_cluster: list | tuple) -> list:
        return [*per_cluster, *[per_cluster[-1]] * (self.k - len(per_cluster))]


def _with_nearest_center(
    rows: DataFrame, squares: list[str], index: str, distance: str
) -> DataFrame:
    """Add the index of the first least of ``squares``, nulls aside, and its square root."""
    first = " ".join(
        f"WHEN {square} THEN {place}" for place, square in enumerate(squares)
    )
    # As a generator of one row, this is not pasted into later filters and computed again there.
    closest = (
        f"stack(1, CASE _least {first} END, sqrt(_least)) AS ({index}, {distance})"
    )
    with_least = rows.selectExpr("*", f"least({', '.join(squares)}, NULL) AS _least")
    return with_least.selectExpr("* EXCEPT (_least)", closest)


def _quote_columns(rows: DataFrame) -> list[str]:
    return [f"`{name}`" for name in rows.columns]
