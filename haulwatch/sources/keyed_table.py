"""A Parquet table with one row per key that supports upserts and deletes.

The table is merge-on-read. An upsert writes only the changed rows as a delta, so its cost does not
depend on the size of the table. Reads merge the deltas with the base, and deltas are compacted once
several have accumulated.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from haulwatch.functions.times import utc_date
from haulwatch.operators.changes import get_latest_per_key
from haulwatch.operators.joins import Lookup
from haulwatch.operators.validation import collect_distinct_dates
from haulwatch.schemas import to_ddl
from haulwatch.session import cached, create_local_frame
from haulwatch.sources.versions import Version, VersionedFolder

_MAX_PARTS = 6


class _Part(NamedTuple):
    """The version number and size in bytes of the base or a delta."""

    version: int
    size: int


class KeyedTable:
    """A keyed table stored in ``folder``, which need not exist yet. Keys must not be null.

    ``time_key`` names a timestamp key column. If set, rows are partitioned or sorted by its date, so
    lookups read only the dates they need.

    By default, an upserted row replaces the stored row with the same key. ``merge`` overrides this: it
    must reduce the rows of each key to one, with the same result regardless of ordering or batching.

    ``compression`` overrides the session's codec for new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        time_key: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.columns = columns
        self.keys = list(keys)
        self._time_key, self._merge = time_key, merge
        self._versions = VersionedFolder(spark, folder, compression)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._parts())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` optionally filters each part by key before merging."""
        parts = [self._scan(part) for part in self._parts()]
        if not parts:
            return create_local_frame(self.spark, [], to_ddl(self.columns))
        rows = self._overlay(
            [key_filter(part) for part in parts] if key_filter else parts
        )
        return rows.filter("NOT is_deleted").select(*self.columns)

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Semi-join the current rows with ``rows`` on the key columns ``on`` (all keys by default).

        ``rows`` is read several times, so it should be cached.
        """
        if not self.exists():
            return self.read()
        on = list(on or self.keys)
        key_lookup = Lookup(rows.select(on).distinct(), on)
        date_filter = self._on_dates_of(rows)
        distribution_key = None if on == self.keys else struct(*self.keys)
        return self.read(
            lambda part: key_lookup.join(
                part.filter(date_filter), distribution_key, "semi"
            )
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have one row per key."""
        self._rewrite(self._marked(rows), kept=[], batch_id=None)

    def upsert(
        self,
        rows: DataFrame,
        is_deleted: Column | None = None,
        batch_id: int | None = None,
    ) -> int:
        """Upsert ``rows`` (one per key), deleting the keys for which ``is_deleted`` is true.

        The write is atomic, and is skipped if ``batch_id`` matches the last committed batch. Returns
        the number of rows written.
        """
        version = (
            self._versions.begin()
            if batch_id is None
            else self._versions.begin_batch(batch_id)
        )
        if version is None:
            return 0
        rows = self._marked(rows, is_deleted)
        if self._time_key:
            # Sorting enables data skipping by date without a shuffle or a small file per date.
            rows = self._dated(rows).sortWithinPartitions("log_date")
        rows_written = version.write("rows", rows)
        _commit(version, self._parts(), batch_id)

        sizes = [part.size for part in self._parts()]
        if len(sizes) > _MAX_PARTS:
            # To limit write amplification, compact an older part only once the newer ones add up to its size.
            candidates = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self.compact(keep=next(candidates, len(sizes) - 2))
        return rows_written

    def accumulate(
        self, rows: DataFrame, aggregates: Sequence[Column], batch_id: int
    ) -> None:
        """Aggregate ``rows`` by key together with the matching stored rows, and upsert the result."""
        partials = rows.select(*self.columns)
        with cached(partials) if self.exists() else nullcontext():
            combined = self.matching(partials).union(partials)
            self.upsert(combined.groupBy(self.keys).agg(*aggregates), batch_id=batch_id)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest ``keep`` parts into one, without changing the table's contents."""
        parts = self._parts()
        if len(parts) > keep + 1:
            rows = self._overlay([self._scan(part) for part in parts[keep:]])
            rows = rows if keep else rows.filter("NOT is_deleted")
            self._rewrite(
                rows, parts[:keep], self._versions.current().details["batch_id"]
            )

    def _parts(self) -> list[_Part]:
        """Return the active parts, oldest first."""
        latest = self._versions.latest()
        return [_Part(*part) for part in latest.details["parts"]] if latest else []

    def _scan(self, part: _Part) -> DataFrame:
        return self._versions.version(part.version).read("rows")

    def _marked(self, rows: DataFrame, is_deleted: Column | None = None) -> DataFrame:
        delete_flag = lit(False) if is_deleted is None else is_deleted
        return rows.select(*self.columns, delete_flag.alias("is_deleted"))

    def _overlay(self, parts: list[DataFrame]) -> DataFrame:
        """Merge consecutive parts into one row per key, including tombstones."""
        base, *deltas = (part.select(*self.columns, "is_deleted") for part in parts)
        if not deltas:
            return base
        if self._merge:
            combined = reduce(DataFrame.union, deltas, base).drop("is_deleted")
            return self._marked(self._merge(combined))
        latest = deltas[0]
        if len(deltas) > 1:
            indexed_deltas = [
                part.withColumn("_part", lit(index))
                for index, part in enumerate(deltas)
            ]
            latest = get_latest_per_key(
                reduce(DataFrame.union, indexed_deltas), self.keys, "_part"
            ).drop("_part")
        return base.join(latest, self.keys, "anti").unionByName(latest)

    def _rewrite(
        self, rows: DataFrame, kept: list[_Part], batch_id: int | None
    ) -> None:
        version = self._versions.begin()
        if self._time_key:
            version.write("rows", self._dated(rows), partition_by="log_date")
        else:
            version.write("rows", rows)
        _commit(version, kept, batch_id)

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("log_date", utc_date(self._time_key))

    def _on_dates_of(self, rows: DataFrame) -> Column:
        if not self._time_key:
            return lit(True)
        return col("log_date").isin(
            collect_distinct_dates(rows, utc_date(self._time_key))
        )


def _commit(version: Version, earlier: list[_Part], batch_id: int | None) -> None:
    version.build_on(*(part.version for part in earlier))
    version.commit(
        parts=[*earlier, _Part(version.number, version.files.size("rows"))],
        batch_id=batch_id,
    )
