"""Helpers for inlining model parameters into a query plan as constants.

The parameters that apply to a row depend on its protocol and, when several models are in use, on its
model. Each (model, protocol) pair is assigned an index, called a slot. The slot is looked up once per
row, and every other lookup indexes into a constant array, which Spark compiles into the scan.
"""

import json
from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit

from haulwatch.errors import ModelError
from haulwatch.model import MAX_PROTOCOLS, Scaler
from haulwatch.schemas import to_ddl
from haulwatch.session import create_local_frame

# The columns added by ``Slots.locate`` that are sufficient to compute a row's distances.
LOCATED_COLUMNS = ("slot", "scope", "position", "scaled_size", "scaled_time")

# Up to this many protocols, a linear array search is faster than a broadcast join.
_MAX_SEARCHED = 64


def constant_array(values: list[float | None], data_type: str = "double") -> str:
    """Return SQL for a numeric array, encoded as one JSON string so that even long arrays parse quickly."""
    return f"from_json('{json.dumps(values)}', 'array<{data_type}>')"


def constant_at(
    index_expr: str, values: Iterable[float | None], data_type: str = "double"
) -> str:
    """Return SQL for the element of ``values`` at the 0-based index given by the SQL ``index_expr``."""
    # If there are no values, no row performs the lookup, so any placeholder works.
    value_list = list(values) or [1]
    if len(set(value_list)) == 1:
        return (
            f"{data_type}(NULL)"
            if value_list[0] is None
            else f"coalesce({data_type}('{value_list[0]}'), 0)"
        )
    element = f"{constant_array(value_list, data_type)}[{index_expr}]"
    # coalesce marks the result as non-nullable, so Spark skips downstream null checks.
    return element if None in value_list else f"coalesce({element}, 0)"


class Slots:
    """Slot lookup for a single model (keyed by None) or several (keyed by the value of the ``by`` column)."""

    def __init__(
        self, scalers: Mapping[Hashable, Scaler], by: str | None = None
    ) -> None:
        self._scalers, self._by = scalers, by
        self.scopes = {key: scope for scope, key in enumerate(scalers)}
        self.pairs = [
            (key, position)
            for key, scaler in scalers.items()
            for position in range(len(scaler.protocols))
        ]
        if len(self.pairs) > MAX_PROTOCOLS:
            raise ModelError(
                f"more than {MAX_PROTOCOLS:,} protocols are too many to send to tasks"
            )

    def constant(
        self, values: Iterable[float | None], data_type: str = "double"
    ) -> str:
        """Return SQL that indexes ``values`` by the row's slot. Expects one value per entry in ``pairs``."""
        return constant_at("slot", values, data_type)

    def locate(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``slot``, ``scope`` (the index of the row's model) and a compact feature vector.

        The vector is the protocol's ``position`` plus ``scaled_size`` and ``scaled_time``. Rows without a slot
        are dropped unless ``keep_unknown`` is set, which keeps them with ``is_known`` false and meaningless values.
        """
        indexed = self._with_place(df).selectExpr(
            "* EXCEPT (_place)",
            "coalesce(_place, 0) > 0 AS is_known",
            "int(greatest(_place - 1, 0)) AS slot",
        )
        if not keep_unknown:
            indexed = indexed.filter("is_known")
        position = self.constant((position for _, position in self.pairs), "int")
        scope = self.constant((self.scopes[key] for key, _ in self.pairs), "int")
        return indexed.selectExpr(
            "*", f"{position} AS position", f"{scope} AS scope"
        ).selectExpr(
            "*",
            f"{self._scaled('file_size', -2)} AS scaled_size",
            f"{self._scaled('transfer_time', -1)} AS scaled_time",
        )

    def _with_place(self, df: DataFrame) -> DataFrame:
        """Add ``_place``: the 1-based slot index, or 0 or null for unmatched rows."""
        protocols = [
            self._scalers[key].protocols[position] for key, position in self.pairs
        ]
        join_keys = {"protocol": "string"}
        key_values = [protocols]
        if self._by not in (None, "protocol"):
            join_keys[self._by] = dict(df.dtypes)[self._by]
            key_values.append([key for key, _ in self.pairs])
        elif len(protocols) <= _MAX_SEARCHED:
            return df.withColumn(
                "_place", array_position(lit(protocols), col("protocol"))
            )
        lookup_rows = zip(*key_values, range(1, len(protocols) + 1))
        lookup = create_local_frame(
            df.sparkSession, lookup_rows, to_ddl({**join_keys, "_place": "bigint"})
        )
        return df.join(broadcast(lookup), list(join_keys), "left")

    def _scaled(self, feature_col: str, index: int) -> str:
        mean = constant_at(
            "scope", (scaler.means[index] for scaler in self._scalers.values())
        )
        divisor = constant_at(
            "scope", (scaler.divisors[index] for scaler in self._scalers.values())
        )
        return f"coalesce(({feature_col} - {mean}) / {divisor}, 0)"
