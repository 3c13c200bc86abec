"""Test CSV reading and validation. The malformed lines are synthetic test data."""

import gzip
from datetime import date, datetime

import pytest

from cupel.operators.skew import BROADCAST_ROWS
from cupel.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS, RAW_SCHEMAS
from cupel.session import overridden
from cupel.sources.feeds import (
    follows_header,
    validate_lines,
    number_lines,
    parse_lines,
    read_lines,
)
from tests.support import to_multiset, create_df


def parse_feed_lines(spark, feed: str, lines) -> dict:
    parsed_df = parse_lines(create_df(spark, zip(lines), "line_text string"), feed)
    return {row.line_text: row for row in parsed_df.collect()}


def test_casts_valid_fields_and_preserves_text(spark):
    expected = {
        ",,,,,,": (None,) * 7,
        '+007, k ,"x",-2147483648,\t,2020-02-29,0001-01-01 23:59:59': (
            *(7, " k ", '"x"', -(2**31), "\t"),
            *(datetime(2020, 2, 29), datetime(1, 1, 1, 23, 59, 59)),
        ),
        f"{'0' * 30}1,{'𝒜' * 50},,,,,": (1, "𝒜" * 50, *[None] * 5),
    }
    for text, row in parse_feed_lines(spark, PRODUCTS, expected).items():
        assert row.reason is None
        assert tuple(row[name] for name in RAW_SCHEMAS[PRODUCTS]) == expected[text]


def test_malformed_line_reports_leftmost_error(spark):
    invalid_integers = (" 1", "1 ", "1.0", "1e3", "-", "٣", "1\u2028", "2147483648")
    invalid_timestamps = (
        *("2023-02-30", "2023-2-03", "0000-01-01", "20230203", " 2023-02-03"),
        *("2023-02-03 24:00:00", "2023-02-03 10:00", "2023-02-03 10:00:00.5"),
        "2023-02-03T10:00:00",
    )
    expected = {
        "1,k": ("field_count", None),
        'x,"a,b",,,,,': ("field_count", None),
        f"1,{'k' * 51},,x,,,": ("too_long", "prd_key"),
        "9223372036854775808,,,,,,x": ("bad_integer", "prd_id"),
        **{
            f",,,{number},,,": ("bad_integer", "prd_cost")
            for number in invalid_integers
        },
        **{
            f",,,,,,{timestamp}": ("bad_date", "prd_end_dt")
            for timestamp in invalid_timestamps
        },
    }
    parsed = parse_feed_lines(spark, PRODUCTS, expected)
    assert {
        text: (row.reason, row.bad_column) for text, row in parsed.items()
    } == expected


def test_date_column_rejects_time_component(spark):
    parsed = parse_feed_lines(
        spark, DEMOGRAPHICS, [",1582-10-10,", ",2020-01-01 00:00:00,"]
    )
    assert [(row.bdate, row.reason) for row in parsed.values()] == [
        (date(1582, 10, 10), None),
        (None, "bad_date"),
    ]


@pytest.mark.parametrize(
    "first_line", ["CID,CNTRY", "\ufeffCID,CNTRY", "", "\ufeff", "1,DE"]
)
def test_only_first_line_is_skipped_as_header_regardless_of_content(
    spark, tmp_path, first_line
):
    (tmp_path / "a.csv").write_bytes(
        f"{first_line}\r\n1,DE\r\n  \r\n\r\nCID,CNTRY".encode()
    )
    accepted_df = validate_lines(read_lines(spark, str(tmp_path)), LOCATIONS).filter(
        "accepted"
    )
    expected = [(2, "1", "DE"), (5, "CID", "CNTRY")]
    assert to_multiset(accepted_df.select("line_no", "cid", "cntry")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("limit", ["1000", "3"], ids=["broadcast", "shuffled"])
def test_preserves_line_numbers_across_splits_directories_and_compression(
    spark, tmp_path, limit
):
    def make_file_content(line_count: int) -> bytes:
        return "".join(f"{n}\n" for n in range(1, line_count + 1)).encode()

    (tmp_path / "later day").mkdir()
    (tmp_path / "large.csv").write_bytes(make_file_content(5000))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(make_file_content(700)))
    for lines in range(4):
        (tmp_path / "later day" / f"{lines}.csv").write_bytes(make_file_content(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": "1",
        BROADCAST_ROWS: limit,
    }
    with overridden(spark, small_split_conf):
        assert spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 20
        lines = read_lines(spark, str(tmp_path))
        numbered_lines = number_lines(lines, lines.filter(follows_header())).collect()
    assert len(numbered_lines) == 5706
    assert all(line.line_no == int(line.line_text) for line in numbered_lines)
