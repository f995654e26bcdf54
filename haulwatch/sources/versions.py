"""Versioned job output with atomic commits.

Each run of a job writes a new numbered subfolder, then its manifest, and then updates the pointer::

    output/v00000002/anomalies/part-*.json
    output/v00000002/_manifest.json
    output/_current.json

Readers ignore a version without a manifest. A rerun therefore replaces the output atomically, a failed
run leaves the previous output current, and no data has to be deleted or overwritten. The manifest
also holds metadata that must be committed with the data, such as a cursor or the run's counts.

``_current.json`` is a copy of the latest manifest and the entry point for readers that do not use this
library. Under ``datasets`` it lists each dataset's ``format`` and its ``parts``, whose ``path`` is
relative to the output folder. Together, the parts hold exactly one copy of the current data.

An appended dataset also references the parts of earlier versions. Small parts are compacted as they
accumulate, so the number of files to open does not grow with the number of runs.
"""

import json
import re
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from haulwatch.errors import NothingPublishedError, SetupError
from haulwatch.session import create_local_frame, observe_metrics
from haulwatch.sources.files import Folder

MANIFEST = "_manifest.json"
POINTER = "_current.json"

# Maximum number of parts per dataset, excluding full parts, which are never rewritten.
_MAX_OPEN_PARTS = 8
_FULL_PART_ROWS = 1_000_000

Manifest = dict[str, Any]


class Version:
    """The datasets of a single run. Writable until ``commit``, and only read afterwards."""

    def __init__(self, folder: "VersionedFolder", manifest: Manifest) -> None:
        self.spark = folder.spark
        self._folder = folder
        self._manifest = manifest
        self.number = manifest["version"]
        self.path = f"{folder.files.path}/{_version_name(self.number)}"

    @property
    def details(self) -> dict[str, Any]:
        """The metadata that the writer passed to ``commit``."""
        return self._manifest["details"]

    @property
    def files(self) -> Folder:
        """The version's folder, for files that are too small to be worth a Spark job."""
        return Folder(self.spark, self.path)

    @property
    def needed_versions(self) -> set[int]:
        """The numbers of this version and of the earlier versions whose files it depends on."""
        parts = (
            part
            for dataset in self._manifest["datasets"].values()
            for part in dataset["parts"]
        )
        return {
            self.number,
            *self._manifest["builds_on"],
            *(part["version"] for part in parts),
        }

    def write(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        partition_by: str | None = None,
    ) -> int:
        """Write ``df`` as the full dataset in the subfolder ``name`` and return its row count."""
        part = self._write_part(name, df, format, partition_by)
        self._describe(name, df, format, [part])
        return part["rows"]

    def append(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        mark: Column | None = None,
        is_empty: bool = False,
    ) -> int:
        """Append ``df`` to the dataset as of the previous version and return the number of new rows.

        Each part records the maximum of the integer column ``mark``, which ``read`` uses for data skipping.
        No file is written for ``df`` if the caller sets ``is_empty``.
        """
        previous = self._folder.latest()
        parts = (
            self._folded(name, previous)
            if previous and name in previous._manifest["datasets"]
            else []
        )
        new_parts = [] if is_empty else [self._write_part(name, df, format, mark=mark)]
        self._describe(
            name, df, format, [part for part in (*parts, *new_parts) if part["rows"]]
        )
        return sum(part["rows"] for part in new_parts)

    def build_on(self, *version_numbers: int) -> None:
        """Record earlier versions that readers of this version also depend on."""
        self._manifest["builds_on"] += version_numbers

    def commit(self, **details: Any) -> None:
        """Make the version visible to readers, along with the JSON-serializable ``details``."""
        self._manifest["details"] = details
        payload = json.dumps(self._manifest)
        self._folder.files.write_text(
            f"{_version_name(self.number)}/{MANIFEST}", payload
        )
        self._folder.files.replace_text(
            POINTER, payload, draft=f"{_version_name(self.number)}/{POINTER}.partial"
        )

    def read(self, name: str, marked_from: int | None = None) -> DataFrame:
        """Read a dataset with the schema it was written with, failing on malformed records.

        If ``marked_from`` is set, skip parts whose maximum ``mark`` is below it.
        """
        if name not in self._manifest["datasets"]:
            raise NothingPublishedError(f"{self.path} has no dataset named {name}")
        parts = self._manifest["datasets"][name]["parts"]
        return self._read_parts(
            name,
            [
                part
                for part in parts
                if marked_from is None or part["mark"] >= marked_from
            ],
        )

    def _describe(
        self, name: str, df: DataFrame, format: str, parts: list[dict]
    ) -> None:
        self._manifest["datasets"][name] = {
            "format": format,
            "parts": parts,
            "schema": df.schema.jsonValue(),
        }

    def _write_part(
        self,
        name: str,
        df: DataFrame,
        format: str,
        partition_by: str | None = None,
        mark: Column | None = None,
    ) -> dict:
        if partition_by:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        df, observation = observe_metrics(
            df,
            count("*").alias("rows"),
            F.max(lit(0) if mark is None else mark).alias("mark"),
        )
        df.write.save(
            f"{self.path}/{name}",
            format,
            partitionBy=partition_by,
            **self._folder.write_options,
        )
        return {
            "path": f"{_version_name(self.number)}/{name}",
            "version": self.number,
            **observation.get,
        }

    def _read_parts(self, name: str, parts: list[dict]) -> DataFrame:
        dataset = self._manifest["datasets"][name]
        schema = StructType.fromJson(dataset["schema"])
        if not parts:
            return create_local_frame(self.spark, [], schema.toDDL())
        paths = [f"{self._folder.files.path}/{part['path']}" for part in parts]
        return self.spark.read.load(paths, dataset["format"], schema, mode="FAILFAST")

    def _folded(self, name: str, previous: "Version") -> list[dict]:
        """Return the previous version's parts, compacting them if needed to make room for one more.

        A part is rewritten once the newer parts together have at least as many rows as it does.
        """
        dataset = previous._manifest["datasets"][name]
        open_parts = [
            part for part in dataset["parts"] if part["rows"] < _FULL_PART_ROWS
        ]
        if len(open_parts) < _MAX_OPEN_PARTS:
            return dataset["parts"]
        row_counts = [part["rows"] for part in open_parts]
        small_parts = open_parts[
            next(
                (i for i, n in enumerate(row_counts) if n <= sum(row_counts[i + 1 :])),
                -2,
            ) :
        ]
        compacted_part = self._write_part(
            f"{name}-folded",
            previous._read_parts(name, small_parts).hint("rebalance"),
            dataset["format"],
        )
        return [
            *(part for part in dataset["parts"] if part not in small_parts),
            compacted_part | {"mark": max(part["mark"] for part in small_parts)},
        ]


class VersionedFolder:
    """A job's output folder. Supports concurrent readers, but only one writer at a time.

    ``compression`` overrides the session's codec for new datasets.
    """

    def __init__(
        self, spark: SparkSession, path: str, compression: str | None = None
    ) -> None:
        self.spark = spark
        self.files = Folder(spark, path)
        self.write_options = {"compression": compression} if compression else {}
        self._last_seen = published.number if (published := self.pointed_to()) else 0

    def begin(self) -> Version:
        """Start the next version."""
        number = self._newest() + 1
        while not self.files.claim(f"{_version_name(number)}/_started"):
            number += 1
        return Version(
            self, {"version": number, "datasets": {}, "builds_on": [], "details": {}}
        )

    def begin_batch(self, batch_id: int) -> Version | None:
        """Start a version for a micro-batch, or return None if Spark is replaying a committed batch.

        The version must be committed with ``batch_id`` in its details.
        """
        latest = self.latest()
        last_batch_id = latest.details.get("batch_id") if latest else None
        if last_batch_id is not None and batch_id < last_batch_id:
            raise SetupError(
                f"{self.files.path} was written by a stream with another checkpoint"
            )
        return None if batch_id == last_batch_id else self.begin()

    def pointed_to(self) -> Version | None:
        """Return the version that external readers see through the pointer file.

        The pointer is stale only if a run failed right after writing its manifest.
        """
        return (
            Version(self, json.loads(self.files.read_text(POINTER)))
            if self.files.exists(POINTER)
            else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(
            map(self.version, filter(self._is_finished, range(self._newest(), 0, -1))),
            None,
        )

    def current(self) -> Version:
        """Return the latest committed version, or raise NothingPublishedError if there is none."""
        if latest := self.latest():
            return latest
        raise NothingPublishedError(f"{self.files.path} holds no finished version")

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        if not self._is_finished(number):
            raise NothingPublishedError(
                f"{self.files.path}/{_version_name(number)} is missing or unfinished"
            )
        return Version(
            self,
            json.loads(self.files.read_text(f"{_version_name(number)}/{MANIFEST}")),
        )

    def superseded(self) -> Iterator[str]:
        """Yield the paths of earlier versions that no current reader needs, for a retention job to delete."""
        published = self.pointed_to()
        referenced_versions = published.needed_versions if published else set()
        for path in self.files.glob("v*") if published else ():
            match = re.search(r"/v([0-9]{8,})$", path)
            if (
                match
                and int(match[1]) < published.number
                and int(match[1]) not in referenced_versions
            ):
                yield path

    def _newest(self) -> int:
        """Find the highest version number without listing the directory.

        Probes forward from the last version seen, or from the pointer if that version no longer exists.
        """
        if not self.files.exists(_version_name(self._last_seen)) and (
            published := self.pointed_to()
        ):
            self._last_seen = published.number
        while self.files.exists(_version_name(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _is_finished(self, number: int) -> bool:
        return self.files.exists(f"{_version_name(number)}/{MANIFEST}")


def _version_name(number: int) -> str:
    return f"v{number:08d}"
