"""Shuffle per-token records without the overhead of one Spark row per token.

Each shuffled row costs about 20 bytes and a microsecond, several times the payload of a token record.
Each task therefore serializes its records by shard into compressed binary blocks (*parcels*), and Spark
shuffles and stores (shard, parcel) rows. Records are NumPy structured arrays of 8-byte fields.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulwatch.session import get_shuffle_partitions

PARCEL_SCHEMA = "shard long, parcel binary"

Step = Callable[[np.ndarray], np.ndarray]
LookupStep = Callable[[np.ndarray, np.ndarray], np.ndarray]
Reader = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

# Approximate number of records a task processes at a time.
_CHUNK_RECORDS = 1 << 19
_PARCEL_RECORDS = 1 << 16
# Minimum record count at which a separate entropy coding table per byte plane is worth the overhead.
_MIN_RECORDS_FOR_OWN_TABLE = 128


class Records:
    """A lazy collection of records that tasks read in chunks from one or more DataFrames."""

    def __init__(self, dtype: np.dtype, *sources: tuple[DataFrame, Reader]) -> None:
        self.dtype, self._sources = dtype, sources

    @classmethod
    def in_parcels(cls, parcels: DataFrame, dtype: np.dtype) -> "Records":
        """Read records from ``parcels``, merging consecutive parcels of the same shard into one chunk."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                np.concatenate([_unpack(dtype, row[1]) for row in rows])
                for rows in _group_by_shard(batches)
            )

        return cls(dtype, (parcels, read))

    def map(self, func: Step, dtype: np.dtype | None = None) -> "Records":
        """Apply ``func`` to each chunk."""
        return self._through(partial(map, func), dtype)

    def union(self, other: "Records") -> "Records":
        """Return the union of both collections, keeping duplicates."""
        return Records(self.dtype, *self._sources, *other._sources)

    def to_frame(self, columns: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
        """Convert to a DataFrame, using ``columns`` to map each chunk to a dict of column arrays."""
        dfs = (
            df.mapInArrow(partial(_to_record_batches, read, columns), schema)
            for df, read in self._sources
        )
        return reduce(DataFrame.union, dfs)

    def to_parcels(self, shard_of: Step) -> DataFrame:
        """Serialize to a DataFrame with ``PARCEL_SCHEMA``, preserving record order within each shard."""
        return self._through(_iter_chunks).to_frame(
            partial(_pack_by_shard, shard_of), PARCEL_SCHEMA
        )

    def reduced(self, shard_of: Step, combine: Step) -> "Records":
        """Apply ``combine`` map-side, shuffle by shard, and reduce each shard to one chunk."""
        dtype = self.dtype

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for rows in _group_by_shard(batches):
                yield from _combine_chunks(
                    combine, np.inf, (_unpack(dtype, row[1]) for row in rows)
                )

        parcels = self._through(
            partial(_combine_chunks, combine, _CHUNK_RECORDS // 2)
        ).to_parcels(shard_of)
        return Records(dtype, (_repartition_by_shard(parcels), read))

    def looked_up(
        self, shard_of: Step, table: DataFrame, table_dtype: np.dtype, func: LookupStep
    ) -> "Records":
        """Co-partition the records with ``table`` by shard and apply ``func(entries, chunk)`` to each chunk.

        Only the current shard's table entries stay in memory. Records are streamed, so their number is unbounded.
        """
        dtype = self.dtype

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for rows in _group_by_shard(batches):
                entries = np.zeros(0, table_dtype)
                for is_request, parcels in groupby(rows, itemgetter(2)):
                    if is_request:
                        yield from map(
                            partial(func, entries),
                            _iter_chunks(_unpack(dtype, row[1]) for row in parcels),
                        )
                    else:
                        entries = np.concatenate(
                            [_unpack(table_dtype, row[1]) for row in parcels]
                        )

        requests = self.to_parcels(shard_of).withColumn("is_request", lit(True))
        return Records(
            dtype,
            (
                _repartition_by_shard(
                    requests.union(table.select("*", lit(False))), "is_request"
                ),
                read,
            ),
        )

    def _through(
        self,
        change: Callable[[Iterable[np.ndarray]], Iterable[np.ndarray]],
        dtype: np.dtype | None = None,
    ) -> "Records":
        sources = (
            (df, partial(_read_and_transform, read, change))
            for df, read in self._sources
        )
        return Records(dtype or self.dtype, *sources)


def _repartition_by_shard(parcels: DataFrame, *sort_cols: str) -> DataFrame:
    num_partitions = get_shuffle_partitions(parcels.sparkSession)
    partition_id = (col("shard") % num_partitions).cast("int")
    return parcels.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", *sort_cols
    )


def _read_and_transform(
    read: Reader, change: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterable[np.ndarray]:
    return change(read(batches))


def _to_record_batches(
    read: Reader, columns: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch(columns(chunk)) for chunk in read(batches) if len(chunk))


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    rows = (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )
    return (group for _, group in groupby(rows, itemgetter(0)))


def _iter_chunks(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for piece in pieces:
        buffer.append(piece)
        count += len(piece)
        if count >= _CHUNK_RECORDS:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)


def _combine_chunks(
    combine: Step, limit: float, pieces: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Aggregate chunks incrementally, flushing the accumulator when it exceeds ``limit`` records and at the end."""
    acc = []
    for chunk in _iter_chunks(pieces):
        acc = [combine(np.concatenate([*acc, chunk]) if acc else chunk)]
        if len(acc[0]) > limit:
            yield acc.pop()
    yield from acc


def _pack_by_shard(shard_of: Step, records: np.ndarray) -> dict:
    shards = shard_of(records)
    sort_indices = shards.astype(np.min_scalar_type(shards.max())).argsort(
        kind="stable"
    )
    shards = shards[sort_indices].astype(np.int64)
    compressor = zstandard.ZstdCompressor(level=1)
    starts = np.union1d(
        np.flatnonzero(np.diff(shards)) + 1, np.arange(0, len(records), _PARCEL_RECORDS)
    )
    parcels = [
        _pack(compressor, records.take(sort_indices[start:end]))
        for start, end in pairwise([*starts, len(records)])
    ]
    return {"shard": shards[starts], "parcel": parcels}


def _pack(compressor: zstandard.ZstdCompressor, records: np.ndarray) -> bytes:
    """Serialize records as a bitmask of their nonzero byte planes, followed by those planes, compressed."""
    fields = records.view(np.uint64).reshape(len(records), -1)
    is_nonzero = (
        np.array([np.bitwise_or.reduce(field) for field in fields.T]).view(np.uint8)
        != 0
    )
    planes = fields.view(np.uint8).T[is_nonzero]
    mask = np.packbits(is_nonzero).tobytes()
    if len(records) < _MIN_RECORDS_FOR_OWN_TABLE:
        return mask + compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([mask, *blocks, stream.flush()])


def _unpack(dtype: np.dtype, parcel: bytes) -> np.ndarray:
    num_fields = dtype.itemsize // 8
    plane_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(parcel, np.uint8, num_fields))
    )
    planes = np.frombuffer(zstandard.decompress(parcel[num_fields:]), np.uint8).reshape(
        len(plane_indices), -1
    )
    records = np.zeros((planes.shape[1], dtype.itemsize), np.uint8)
    records.T[plane_indices] = planes
    return records.view(dtype).ravel()
