"""A full set of small synthetic test tables with a high proportion of edge cases."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulwatch.schemas import (
    EXPORT_COLUMNS,
    FEED_COLUMNS,
    LOG_POSITIONS,
    LOG_FIELD_COUNT,
    TRANSFER_COLUMNS,
)
from tests.builders import make_export_line

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_CURSOR = datetime(2024, 10, 5, 16, 30, 2, 500_000)
_MIDNIGHT = datetime(2024, 10, 7)
_KNOWN_PROTOCOLS = ["SFTP", "FTP", "", "it's\\odd", " ftp", "unused"]
_PROTOCOLS = (
    ["SFTP"] * 9
    + ["FTP"] * 5
    + _KNOWN_PROTOCOLS[2:5]
    + ["ftp", "FTP ", "￮", "\U0001f69a", None]
)
_APIS = ["/a", "/a", "/A", "", "café", "café", 'say "hi", ', "x" * 3_000, None]
_SIZES = [1_024] * 12 + [1_023, 2_047, 2_048, 0, -1, 5_000, 70_000, None]
_TIMES = [0.0, -1.0, 0.25, 0.25, 0.5, 40.0, math.nan, math.inf, -math.inf, None, None]
_OFFSETS = [
    0,
    0,
    0.000001,
    -0.000001,
    0.3,
    0.999999,
    1,
    5,
    60,
    60.000001,
    61,
    300,
    3_600,
]
_LAGS = [
    0,
    0,
    -0.0005,
    -90_000,
    1,
    5,
    5.000001,
    600,
    600.000001,
    3_600,
    86_400,
    100_000,
    180_000,
]

# A mix of valid and deliberately malformed raw field values.
_RAW_FIELD_VALUES = {
    "transfer_id": [
        "",
        '""',
        "+7",
        "007",
        '"8"',
        "-3",
        "9223372036854775808",
        "1.0",
        " 4",
    ],
    "direction": ["", '"send"', "Send", "send ", "receive"],
    "protocol": [
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        'a"b',
        '"open',
        '"a"b',
        " ",
        '""""',
    ],
    "file_size": ["", " 12", "12 kB", '"1,024"', "1e3", "-0", "４２", "9" * 20, "null"],
    "transfer_time": [
        "",
        "1.",
        ".5",
        "1e999",
        "1E-3",
        "+2",
        "nan",
        "Infinity",
        " 1 ",
        "1d",
        "\t1",
    ],
    "inserted_time": [
        "",
        "2024-1-2 3:4:5",
        "2024-02-29 23:59:59.9999999999",
        "2024-10-06 02:15:00",
        "2023-02-29 00:00:00",
        "2024-10-03 24:00:00",
        "2024-10-03 07:04:60",
        "2024-10-03T07:04:09",
        "2024-10-03 07:04:09.",
        "24-10-03 07:04:09",
        "0000-00-00 00:00:00",
        "1969-12-31 23:59:59.5",
    ],
}


def write_table(path: Path, rows: list[dict], columns: dict[str, str]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_tables(
    folder: Path, seed: int = 0, num_transfers: int = 1_500
) -> str:
    rng = random.Random(seed)
    transfer_ids = rng.sample(range(-num_transfers, 3 * num_transfers), num_transfers)
    hosts = ["a.example", "b.example", None]
    log_rows = [
        _random_transfer(rng, transfer_id) | {"remote_host": rng.choice(hosts)}
        for transfer_id in transfer_ids
    ]
    tables = {
        "transfer_log": (log_rows, _log_columns()),
        "transfer_feed": (_random_feed_rows(rng, num_transfers), FEED_COLUMNS),
        "export_lines": (_random_export_rows(rng, num_transfers // 2), EXPORT_COLUMNS),
        "scan_cursor": (
            [{"insertedtime": _CURSOR}, {"insertedtime": _CURSOR - timedelta(days=3)}],
            {"insertedtime": "timestamp"},
        ),
        **_model(rng),
    }
    for name, (rows, columns) in tables.items():
        write_table(folder / f"{name}.parquet", rng.sample(rows, len(rows)), columns)
    return str(folder)


def _log_columns() -> dict[str, str]:
    """Return the log schema. Some unused column names collide with columns that scoring adds."""
    names_by_position = {position: name for name, position in LOG_POSITIONS.items()}
    names_by_position |= {2: "status", 3: "distance", 4: "remote_host", 5: "position"}
    ordered_names = (
        names_by_position.get(position, f"unused_{position}")
        for position in range(LOG_FIELD_COUNT)
    )
    return {name: TRANSFER_COLUMNS.get(name, "string") for name in ordered_names}


def _random_timestamp(rng: random.Random) -> datetime:
    day_offset = timedelta(days=rng.choice([-8, -7, -1, 0, 0, 0, 1, 2, 7]))
    base_time = rng.choice(
        [_CURSOR + day_offset, _MIDNIGHT + day_offset] * 10 + [datetime(1970, 1, 1)]
    )
    return base_time + timedelta(seconds=rng.choice(_OFFSETS))


def _random_transfer(rng: random.Random, transfer_id: int) -> dict:
    typical_duration = round(rng.expovariate(1), 2)
    return {
        "transfer_id": transfer_id,
        "inserted_time": _random_timestamp(rng) if rng.random() < 0.97 else None,
        "direction": rng.choice(["send"] * 25 + ["receive", "Send", "send ", "", None]),
        "protocol": rng.choice(_PROTOCOLS),
        "file_size": rng.choice(_SIZES),
        "transfer_time": typical_duration if rng.random() < 0.6 else rng.choice(_TIMES),
        "api": rng.choice(_APIS + [f"/v{rng.randrange(12)}"] * 5),
    }


def _random_feed_rows(rng: random.Random, num_changes: int) -> list[dict]:
    versions = []
    for change_id in range(num_changes):
        version = _random_transfer(rng, rng.randrange(num_changes // 3))
        if versions and rng.random() < 0.4:
            version |= {
                name: versions[-1][name] for name in ("transfer_id", "inserted_time")
            }
        visible_time = (version["inserted_time"] or _MIDNIGHT) + timedelta(
            seconds=rng.choice(_LAGS)
        )
        versions.append(
            {"change_id": change_id, "visible_time": visible_time, **version}
        )
    return versions + rng.choices(versions, k=num_changes // 5)


def _random_export_rows(rng: random.Random, num_lines: int) -> list[dict]:
    rows = []
    for line_id in range(num_lines):
        fields = {
            "transfer_id": str(rng.randrange(num_lines // 2)),
            "file_size": str(line_id),
        }
        for name in rng.sample(sorted(_RAW_FIELD_VALUES), rng.randrange(3)):
            fields[name] = rng.choice(_RAW_FIELD_VALUES[name])
        text = make_export_line(rng.choice(["", "x", '"a,[b]"', '""']), **fields)
        text = rng.choice([text] * 20 + ["", text + ",", text[:-25], '"' + text])
        rows.append(
            {
                "line_id": line_id,
                "export_file": f"log-{line_id // 200}.csv",
                "line_text": text,
            }
        )
    return rows


def _model(rng: random.Random) -> dict[str, tuple]:
    protocol_frequencies = [0.5, 0.3, 0.1, 0.06, 0.04, 0.0]
    means = [*protocol_frequencies, 2_000.0, 1.0]
    stdevs = [*(math.sqrt(p * (1 - p)) for p in protocol_frequencies), 8_000.0, 2.0]
    features = [
        *(f"protocol={name}" for name in _KNOWN_PROTOCOLS),
        "file_size",
        "transfer_time",
    ]

    def make_centroid(
        protocol_index: int, file_size: float, transfer_time: float
    ) -> list[float]:
        raw = [
            *(float(index == protocol_index) for index in range(len(_KNOWN_PROTOCOLS))),
            file_size,
            transfer_time,
        ]
        return [
            (value - mean) / (stdev or 1)
            for value, mean, stdev in zip(raw, means, stdevs)
        ]

    # Cluster IDs are non-contiguous, 40 duplicates the centroid of 3, and 12 has no training distances.
    centroids = {
        3: make_centroid(0, 1_024, 0.25),
        40: make_centroid(0, 1_024, 0.25),
        -2: make_centroid(0, 1_500, 3.1),
        7: make_centroid(1, 900, 0.7),
        12: make_centroid(1, 1_100, 38),
        5_000_000_000: make_centroid(2, 60_000, 1.3),
        9: make_centroid(3, 1_000, 0.9),
    }
    cluster_sizes = {3: 299, 40: 5, -2: 100, 7: 450, 5_000_000_000: 1, 9: 99}
    return {
        "model_protocols": (
            [
                {"protocol": name, "idx": idx}
                for idx, name in enumerate(_KNOWN_PROTOCOLS)
            ],
            {"protocol": "string", "idx": "bigint"},
        ),
        "model_scaler": (
            [
                {
                    "idx": idx,
                    "feature": feature,
                    "mean": means[idx],
                    "stdev": stdevs[idx],
                }
                for idx, feature in enumerate(features)
            ],
            {"idx": "bigint", "feature": "string", "mean": "double", "stdev": "double"},
        ),
        "model_centroids": (
            [
                {"cluster_id": cluster_id, "center": vector}
                for cluster_id, vector in centroids.items()
            ],
            {"cluster_id": "bigint", "center": "array<double>"},
        ),
        "model_distances": (
            [
                {"cluster_id": cluster_id, "distance": rng.randrange(200) / 311}
                for cluster_id, size in cluster_sizes.items()
                for _ in range(size)
            ],
            {"cluster_id": "bigint", "distance": "double"},
        ),
    }
