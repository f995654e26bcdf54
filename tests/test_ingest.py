from pathlib import Path

import pytest
from haulwatch.jobs.polling import LogPoller
from haulwatch.operators.exports import parse_lines
from haulwatch.schemas import LOG_POSITIONS
from tests.builders import at, make_export_line, make_export_df, make_log_df, transfer
from tests.comparison import assert_same_rows

SECONDS_UNTIL_MIDNIGHT = 14 * 3_600 + 55 * 60


@pytest.fixture(scope="module")
def log(spark):
    return make_log_df(
        spark,
        transfer(0.123456, transfer_id=-50, api="\U0001f69a é" + "x" * 5_000),
        transfer(None, protocol=None, file_size=None, transfer_time=None, api=None),
        transfer(2, transfer_time=9.0, transfer_id=2**40),
        *(
            transfer(2, transfer_time=9.0, direction=direction)
            for direction in ("send ", "SEND", "sender", "receive")
        ),
    )


def test_malformed_lines_get_rejection_reasons(spark):
    # Synthetic lines, deliberately malformed for this test.
    expected = {
        make_export_line(): None,
        make_export_line(filler='"a,""b"""', inserted_time="", file_size='""'): None,
        "": "empty_line",
        make_export_line(api='a"b'): "bad_quoting",
        make_export_line(api='"open'): "bad_quoting",
        "1,send": "too_few_fields",
        make_export_line(api="a,b"): "too_many_fields",
        make_export_line(**{name: name for name in LOG_POSITIONS}): "header",
        make_export_line(transfer_id=""): "no_transfer_id",
        make_export_line(transfer_id="?"): "bad_transfer_id",
        make_export_line(file_size="12 kB"): "bad_file_size",
        make_export_line(transfer_time="nan"): "bad_transfer_time",
        make_export_line(inserted_time="2023-02-29 00:00:00"): "bad_inserted_time",
    }
    assert_same_rows(
        parse_lines(make_export_df(spark, *expected)).select("line_text", "reason"),
        expected.items(),
    )


def test_large_quoted_field_is_not_truncated(spark):
    parsed = parse_lines(
        make_export_df(spark, make_export_line(api='"' + 'a,""' * 100_000 + '"'))
    ).first()
    assert parsed.reason is None and parsed.api == 'a,"' * 100_000
