"""Training rows packed for the many passes that k-means makes over them.

Within a protocol a transfer is a point in a plane of size and time. Each task packs its neighbouring
points into tiles, each with its mean and its reach. A tile that is clear of every border between
clusters is then counted whole, and only the few on a border are opened. This is exact, and is the
idea of Kanungo et al., "An efficient k-means clustering algorithm" (2002), on a fixed grid.

A pass serves any number of runs, so ten restarts or a sweep over k cost no more passes than one
fit. Tiles are cached with their lineage, so lost ones are simply rebuilt.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from haulwatch.model import Scaler
from haulwatch.operators import seeding, tile_math
from haulwatch.operators.seeding import CandidateDraw
from haulwatch.operators.slots import LOCATED_COLUMNS, Slots
from haulwatch.operators.tile_math import SUMS, Centers, Points
from haulwatch.session import new_scratch_path, get_shuffle_partitions

# Partial results up to this many rows are collected as they are, which saves a shuffle per pass.
_DIRECT_SUM_ROWS = 1 << 18

# A set, its distinct candidates as rows of (position, size, time), how many to pick, and a random stream.
SeedingRequest = tuple[Hashable, np.ndarray, int, int]


def to_compact_centers(scaler: Scaler, centers: np.ndarray) -> Centers:
    """Full center vectors in the form that distances are measured with."""
    terms = np.ascontiguousarray(scaler.protocol_terms(centers).T)
    return Centers(terms, centers[:, -2].copy(), centers[:, -1].copy())


class Tiles:
    """The cached tiles of one or several training sets. Use it in a ``with`` block.

    Rows whose protocol their set's scaler lacks are left out.
    """

    def __init__(
        self, rows: DataFrame, scalers: Mapping[Hashable, Scaler], by: str | None = None
    ) -> None:
        self.scalers = scalers
        slots = Slots(scalers, by)
        self._scopes = slots.scopes
        points = slots.locate(rows).selectExpr(
            "slot",
            "scope",
            "position",
            "transfer_id",
            "scaled_size AS size",
            "scaled_time AS time",
        )
        self._tiles = points.mapInArrow(tile_math.pack_tiles, tile_math.TILE_SCHEMA)

    def __enter__(self) -> "Tiles":
        self._tiles = self._keep(self._tiles)
        self._without_ids = self._tiles.drop("transfer_ids")
        self._partitions = self._without_ids.rdd.getNumPartitions()
        return self

    def __exit__(self, *failure: object) -> None:
        self._tiles.unpersist()

    def located(self) -> DataFrame:
        """The rows again, with the ``LOCATED_COLUMNS``, without reading their source."""
        members = "inline(arrays_zip(sizes, times)) AS (scaled_size, scaled_time)"
        return self._tiles.selectExpr("*", members).select(*LOCATED_COLUMNS)

    def cluster_sums(
        self, runs: Sequence[tuple[Hashable, np.ndarray]]
    ) -> list[np.ndarray]:
        """One pass. For each (set, centers), the ``SUMS`` per cluster and protocol position."""
        shorts = [
            (key, to_compact_centers(self.scalers[key], centers))
            for key, centers in runs
        ]
        results = [
            np.zeros((len(SUMS), *short.protocol_terms.shape)) for _, short in shorts
        ]
        sums = self._pass(
            self._without_ids, tile_math.sum_tiles, shorts, tile_math.SUMS_SCHEMA
        )
        if (
            self._partitions * sum(result[0].size for result in results)
            > _DIRECT_SUM_ROWS
        ):
            merged = [F.sum(name).alias(name) for name in SUMS]
            sums = sums.groupBy("run", "nearest", "position").agg(*merged)

        columns = [column.to_numpy() for column in sums.toArrow().columns]
        for run, nearest, position, amounts in zip(
            *columns[:3], np.column_stack(columns[3:])
        ):
            results[run][:, nearest, position] += amounts
        return results

    def draw(self, runs: Sequence[SeedingRequest]) -> list[np.ndarray]:
        """One pass. Per run, rows drawn in proportion to their squared distance from its candidates."""
        races = [
            (key, CandidateDraw(_as_centers(self.scalers[key], known), *rest))
            for key, known, *rest in runs
        ]
        winners = self._pass(
            self._tiles, seeding.race_in_tiles, races, seeding.SAMPLED_CANDIDATES_SCHEMA
        )
        counts = [race.count for _, race in races]
        if self._partitions * sum(counts) > _DIRECT_SUM_ROWS:
            place = row_number().over(Window.partitionBy("run").orderBy("finish"))
            winners = winners.withColumn("place", place).filter(
                col("place") <= max(counts)
            )
        found = winners.toArrow().sort_by(
            [("run", "ascending"), ("finish", "ascending")]
        )
        points = np.column_stack(
            [found[name].to_numpy() for name in ("position", "size", "time")]
        )
        per_run = np.split(
            points, found["run"].to_numpy().searchsorted(range(1, len(runs)))
        )
        return [each[:count] for each, count in zip(per_run, counts)]

    def choose(self, runs: Sequence[SeedingRequest]) -> list[np.ndarray]:
        """One pass, to weigh each run's candidates by all rows. A task per run then picks among them."""
        shorts = [
            (key, _as_centers(self.scalers[key], candidates))
            for key, candidates, *_ in runs
        ]

        def pick(weights: pa.Table) -> pa.Table:
            run = weights["run"][0].as_py()
            _, candidates, k, stream = runs[run]
            weighted = _as_points(
                candidates, weights.sort_by("candidate")["weight"].to_numpy()
            )
            return pa.table(
                {
                    "run": [run],
                    "chosen": [seeding.choose(weighted, shorts[run][1], k, stream)],
                }
            )

        picked = (
            self._pass(
                self._without_ids,
                seeding.weigh_in_tiles,
                shorts,
                seeding.WEIGHTS_SCHEMA,
            )
            .repartition("run")
            .groupBy("run", "candidate")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("run")
            .applyInArrow(pick, "run long, chosen array<long>")
        )
        chosen = dict(picked.collect())
        return [candidates[chosen[run]] for run, (_, candidates, *_) in enumerate(runs)]

    def farthest(self, key: Hashable, centers: np.ndarray) -> Row | None:
        """One pass. The row of a set that is farthest from its nearest center."""
        search = partial(
            tile_math.farthest_in_tiles, to_compact_centers(self.scalers[key], centers)
        )
        return (
            self._of_sets(self._tiles, [key])
            .mapInArrow(search, tile_math.FARTHEST_SCHEMA)
            .orderBy(desc("squared"), "transfer_id")
            .first()
        )

    def each_in_a_task(
        self,
        keys: Collection[Hashable],
        work: Callable[["HeldSet"], pa.Table],
        schema: str,
    ) -> Iterable[tuple[Hashable, dict]]:
        """Hand each of these sets, which must be small, to ``work`` in a task, and collect its rows."""
        scalers = dict(self.scalers)
        all_keys = list(self._scopes)

        def work_on_set(tiles: pa.Table) -> pa.Table:
            scope = tiles["scope"][0].as_py()
            result = work(HeldSet(all_keys[scope], scalers[all_keys[scope]], tiles))
            return result.append_column("scope", pa.repeat(scope, len(result)))

        results = (
            self._of_sets(self._tiles, keys)
            .repartition(get_shuffle_partitions(self._tiles.sparkSession), "scope")
            .groupBy("scope")
            .applyInArrow(work_on_set, f"{schema}, scope long")
        )
        return (
            (all_keys[row.pop("scope")], row) for row in results.toArrow().to_pylist()
        )

    def _pass(
        self,
        tiles: DataFrame,
        kernel: Callable,
        runs: Sequence[tuple[Hashable, object]],
        schema: str,
    ) -> DataFrame:
        by_scope = defaultdict(list)
        for run, (key, argument) in enumerate(runs):
            by_scope[self._scopes[key]].append((run, argument))
        return self._of_sets(tiles, {key for key, _ in runs}).mapInArrow(
            partial(kernel, dict(by_scope)), schema
        )

    def _of_sets(self, tiles: DataFrame, keys: Collection[Hashable]) -> DataFrame:
        if len(keys) == len(self._scopes):
            return tiles
        return tiles.filter(
            f"scope IN ({', '.join(str(self._scopes[key]) for key in keys)})"
        )

    def _keep(self, tiles: DataFrame) -> DataFrame:
        return tiles.persist()


class PartitionedTiles(Tiles):
    """Tiles that are written to the shared folder by set, for passes that each take only one set."""

    def _keep(self, tiles: DataFrame) -> DataFrame:
        folder = new_scratch_path(tiles.sparkSession, "tiles")
        tiles.hint("rebalance", "scope").write.parquet(folder, partitionBy="scope")
        return tiles.sparkSession.read.schema(tiles.schema).parquet(folder)


class HeldSet:
    """A small training set inside one task. It answers the passes of ``Tiles`` with the same results."""

    def __init__(self, key: Hashable, scaler: Scaler, tiles: pa.Table) -> None:
        (batch,) = tiles.combine_chunks().to_batches()
        self.scalers, self._scaler = {key: scaler}, scaler
        self._points = tile_math.unpack_tiles(batch)
        self._ids = batch["transfer_ids"].flatten().to_numpy()

    def cluster_sums(
        self, runs: Sequence[tuple[Hashable, np.ndarray]]
    ) -> list[np.ndarray]:
        """See ``Tiles.cluster_sums``."""
        return [
            tile_math.cluster_sums(
                self._points, to_compact_centers(self._scaler, centers)
            )
            for _, centers in runs
        ]

    def draw(self, runs: Sequence[SeedingRequest]) -> list[np.ndarray]:
        """See ``Tiles.draw``."""
        races = (
            CandidateDraw(_as_centers(self._scaler, known), *rest)
            for _, known, *rest in runs
        )
        return [
            seeding.sample_candidates(self._points, self._ids, race)[:, 1:]
            for race in races
        ]

    def choose(self, runs: Sequence[SeedingRequest]) -> list[np.ndarray]:
        """See ``Tiles.choose``."""
        chosen = []
        for _, candidates, k, stream in runs:
            short = _as_centers(self._scaler, candidates)
            weighted = _as_points(
                candidates, seeding.candidate_weights(self._points, short)
            )
            chosen.append(candidates[seeding.choose(weighted, short, k, stream)])
        return chosen


def _as_centers(scaler: Scaler, candidates: np.ndarray) -> Centers:
    return to_compact_centers(scaler, scaler.vectors(candidates))


def _as_points(candidates: np.ndarray, weights: np.ndarray) -> Points:
    return Points(
        candidates[:, 0].astype(np.intp), candidates[:, 1], candidates[:, 2], weights
    )
