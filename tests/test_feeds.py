"""Tests for parsing the raw feeds. All corrupt lines here are synthetic."""

import gzip
import json
from contextlib import suppress
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from skyledger.domain.events import extract_booking_records
from skyledger.plans.feed_repair import (
    profile_json,
    salvage_corrupt_lines,
    salvage_rows,
)
from skyledger.plans.ingest import clean_airports, quarantine_booking_lines
from skyledger.schemas import AIRPORT_RECORD, BOOKING_RECORD, PASSENGER_FLIGHT_COLUMNS
from skyledger.sources.airport_feed import parse_airport_lines, read_airport_files
from skyledger.sources.booking_feed import parse_booking_lines, read_booking_files
from tests.awkward import AIRPORT_LINES
from tests.builders import (
    booking,
    make_feed_line,
    make_dataframe,
    message,
    make_line_rows,
    passenger_of,
    product_of,
    write_lines,
)
from tests.compare import assert_rows_equal, collect_rows

VALID_LINE = make_feed_line()
PASSENGER = passenger_of(booking())
PRODUCT = product_of(booking())
EVENT_TIME = booking()["event_timestamp"]


def make_message_line(passengers: object, products: object) -> str:
    return json.dumps(message(EVENT_TIME, passengers, products))


def make_expected_record(**overrides: object) -> tuple:
    return tuple(booking(**overrides)[name] for name in BOOKING_RECORD.names)


def parse(spark, lines):
    return parse_booking_lines(
        make_dataframe(spark, "booking_lines", make_line_rows(lines))
    )


CORRUPT_LINE_REASONS = {
    "plain text": "not a JSON object",
    "null": "not a JSON object",
    "17": "not a JSON object",
    "[]": "not a JSON object",
    f"[{VALID_LINE}]": "not a JSON object",
    "\t": "not a JSON object",
    VALID_LINE[:-1]: "malformed or cut-off JSON",
    VALID_LINE + "}": "malformed or cut-off JSON",
    VALID_LINE + " junk": "malformed or cut-off JSON",
    VALID_LINE + VALID_LINE: "malformed or cut-off JSON",
    f"{VALID_LINE},{VALID_LINE}": "malformed or cut-off JSON",
    VALID_LINE + ',{"_closed":true}]} junk': "malformed or cut-off JSON",
    VALID_LINE + ',{"timestamp":"x"}]} junk': "malformed or cut-off JSON",
    VALID_LINE + '],"items":[{}': "malformed or cut-off JSON",
    "{'timestamp': 'single quotes'}": "malformed or cut-off JSON",
    '{"spare": NaN}': "malformed or cut-off JSON",
    '{"event": "text"}': "a member has the wrong type",
    '{"event": ""}': "a member has the wrong type",
    '{"event": []}': "a member has the wrong type",
    make_feed_line(passenger_age="41"): "a member has the wrong type",
    make_feed_line(passenger_age=""): "a member has the wrong type",
    make_feed_line(passenger_age=41.5): "a member has the wrong type",
    make_feed_line(passenger_age=2**63): "a member has the wrong type",
    make_message_line(PASSENGER, [PRODUCT]): "a member has the wrong type",
    make_message_line([PASSENGER, 7], [PRODUCT]): "a member has the wrong type",
    make_message_line([PASSENGER], [{"flight": True}]): "a member has the wrong type",
}

LINES_WITHOUT_RECORDS = [
    "",
    "   ",
    "{}",
    '{"heartbeat": 1}',
    '{"event": null}',
    make_message_line([], [PRODUCT]),
]
LINES_WITHOUT_RECORDS += [make_message_line([PASSENGER], None)]


def test_corrupt_lines_are_kept_with_reason_and_produce_no_records(spark):
    parsed = parse(spark, CORRUPT_LINE_REASONS)
    assert (
        dict(collect_rows(parsed.select("raw_line", "reason"))) == CORRUPT_LINE_REASONS
    )
    assert extract_booking_records(parsed).count() == 0


def test_lines_without_records_are_not_corrupt(spark):
    parsed = parse(spark, LINES_WITHOUT_RECORDS)
    assert parsed.filter("reason IS NOT NULL").count() == 0
    assert extract_booking_records(parsed).count() == 0


def test_scalars_in_string_fields_are_cast_and_line_padding_is_ignored(spark):
    lines = [f"  {make_feed_line(passenger_uci=17, booking_status=True)} "]
    expected = make_expected_record(passenger_uci="17", booking_status="true")
    assert_rows_equal(extract_booking_records(parse(spark, lines)), [expected])


def test_unknown_fields_are_ignored(spark):
    lines = [
        f'{{"{name}": "yes", {VALID_LINE[1:]}'
        for name in ("_closed", "_rejected", "items")
    ]
    assert_rows_equal(
        extract_booking_records(parse(spark, lines)), [make_expected_record()] * 3
    )


def test_extracts_every_passenger_product_pair_including_nulls(spark):
    records = extract_booking_records(
        parse(spark, [make_message_line([PASSENGER, None], [PRODUCT, None, {}])])
    )
    pairs = [
        ("A", "KL"),
        ("A", None),
        ("A", None),
        (None, "KL"),
        (None, None),
        (None, None),
    ]
    assert_rows_equal(records.select("passenger_uci", "operating_airline"), pairs)


def test_reads_gzip_and_crlf_files(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(f"{VALID_LINE}\n".encode()))
    (tmp_path / "b.json").write_bytes(
        f"\ufeff{VALID_LINE}\r\n\r\n{VALID_LINE}".encode()
    )
    parsed = parse_booking_lines(read_booking_files(spark, str(tmp_path)))
    assert_rows_equal(extract_booking_records(parsed), [make_expected_record()] * 3)
    assert parsed.filter("reason IS NOT NULL").count() == 0


def test_airport_fields_are_cast_without_losing_records(spark, tmp_path):
    lines = [
        '1,"Say \\"hi\\", all"," Town ","","AAA","\\N",junk,\\N,12',
        '2,,,,,,1.5,2,3,4,"E","Zone","airport","source","extra"',
        '3,"",Twin',
        "3,\\N,Twin",
        "3,,Twin",
        "  ",
    ]
    airports = clean_airports(
        read_airport_files(spark, write_lines(tmp_path / "a.dat", lines))
    )
    expected = [
        (1, 'Say "hi", all', " Town ", None, "AAA", None, None, None, 12, *[None] * 5),
        (2, *[None] * 5, 1.5, 2.0, 3, 4.0, "E", "Zone", "airport", "source"),
        *[(3, None, "Twin", *[None] * 11)] * 2,
    ]
    assert_rows_equal(airports, expected)


def test_airport_parsing_matches_for_table_and_file_sources(spark, tmp_path):
    from_file = read_airport_files(
        spark, write_lines(tmp_path / "a.dat", AIRPORT_LINES)
    )
    from_table = parse_airport_lines(
        make_dataframe(spark, "airport_lines", make_line_rows(AIRPORT_LINES))
    )
    assert_rows_equal(from_table.select(AIRPORT_RECORD.names), collect_rows(from_file))


def test_profile_json_traverses_nested_fields_and_skips_invalid_lines(spark):
    lines = [
        '{"a": [[1, 2.5], {"B": null}], "": true}',
        '{"a": "x"}',
        "[1]",
        '{"a": NaN}',
        "{}",
    ]
    profile = profile_json(
        make_dataframe(spark, "booking_lines", make_line_rows(lines))
    )
    expected = [
        ("", "boolean", 1, 1),
        ("a", "array", 1, 1),
        ("a", "string", 1, 1),
        ("a[]", "array", 1, 1),
        ("a[]", "object", 1, 1),
        ("a[].B", "null", 1, 1),
        ("a[][]", "number", 2, 1),
    ]
    assert_rows_equal(profile.drop("first_received"), expected)


def test_profile_json_handles_deep_nesting(spark):
    line = f'{{"top": 1, "a": {"[" * 14_000}true{"]" * 14_000}}}'
    profile = profile_json(
        make_dataframe(spark, "booking_lines", make_line_rows([line]))
    )
    path_stats = profile.groupBy("json_type").agg(count("*"), F.max(length("path")))
    assert_rows_equal(
        path_stats,
        [("number", 1, 3), ("array", 14_000, 27_999), ("boolean", 1, 28_001)],
    )


def test_profile_json_accepts_same_lines_as_json_loads(spark):
    rng, lines, valid_line_keys = Random(5), [], set()
    for number in range(3000):
        chars = list(
            r'"s\"\u00e9:": [-1.5e+3, 0, "x\\", {}], "t" :[true,null], "u": {"v": "1"}'
        )
        for _ in range(rng.randint(0, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(["", *'"\\,:0.e-[]{} \t\x01'])
        lines.append(f'{{"line {number}": 0, {"".join(chars)}}}')
        with suppress(ValueError):
            valid_line_keys.add(next(iter(json.loads(lines[-1]))))
    profile = profile_json(
        make_dataframe(spark, "booking_lines", make_line_rows(lines))
    )
    assert {
        row.path for row in profile.collect() if row.path.startswith("line ")
    } == valid_line_keys


OTHER_BOOKING_FIELDS = {
    "event_timestamp": "2019-03-02T00:00:00Z",
    "passenger_uci": "B",
    "origin_airport": "NRT",
}
OTHER_LINE = make_feed_line(**OTHER_BOOKING_FIELDS)
SECOND_PRODUCT = product_of(booking(origin_airport="LHR"))
DEEPLY_NESTED_FIELD = f'"spare": {'{"a": ' * 5000}1{"}" * 5000}, "bookingStatus"'
TWO_PRODUCT_RECORDS = [
    make_expected_record(),
    make_expected_record(origin_airport="LHR"),
]
TWO_PRODUCT_LINE = make_message_line([PASSENGER], [PRODUCT, SECOND_PRODUCT])


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (TWO_PRODUCT_LINE[:-30], [make_expected_record()]),
        (f"relay 7: {VALID_LINE}", [make_expected_record()]),
        (f"[{VALID_LINE}]", [make_expected_record()]),
        (make_feed_line(passenger_age="41"), [make_expected_record(passenger_age=41)]),
        (
            make_feed_line(passenger_age="forty"),
            [make_expected_record(passenger_age=None)],
        ),
        (
            make_feed_line(passenger_uci='}"{')[:-1],
            [make_expected_record(passenger_uci='}"{')],
        ),
        (VALID_LINE[: VALID_LINE.index("departureDate")], []),
        ("plain text", []),
    ],
    ids=[
        "cut",
        "prefixed",
        "listed",
        "age as text",
        "age in words",
        "braces",
        "early cut",
        "text",
    ],
)
def test_salvage_recovers_only_values_present_in_line(spark, line, expected):
    assert_rows_equal(
        salvage_rows(parse(spark, [line])).select(BOOKING_RECORD.names), expected
    )


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            VALID_LINE + OTHER_LINE,
            [make_expected_record(), make_expected_record(**OTHER_BOOKING_FIELDS)],
        ),
        (
            f"[{VALID_LINE},{OTHER_LINE}]",
            [make_expected_record(), make_expected_record(**OTHER_BOOKING_FIELDS)],
        ),
        (
            make_message_line([7, PASSENGER], [PRODUCT, 7, [], "x", SECOND_PRODUCT]),
            TWO_PRODUCT_RECORDS,
        ),
        (
            TWO_PRODUCT_LINE.replace('"bookingStatus"', DEEPLY_NESTED_FIELD, 1)[:-1],
            TWO_PRODUCT_RECORDS,
        ),
        (VALID_LINE[1:], [make_expected_record()]),
    ],
    ids=["joined", "listed", "odd elements", "deep member", "no first brace"],
)
def test_salvage_reads_all_events_and_array_elements(spark, line, expected):
    assert_rows_equal(
        salvage_rows(parse(spark, [line])).select(BOOKING_RECORD.names), expected
    )


def test_salvage_does_not_merge_truncated_event_with_next_event(spark):
    offsets = range(1, VALID_LINE.index("}}]") + 2)
    lines = [
        VALID_LINE[:offset]
        + make_feed_line(**OTHER_BOOKING_FIELDS, passenger_age=offset)
        for offset in offsets
    ]
    expected = [
        make_expected_record(**OTHER_BOOKING_FIELDS, passenger_age=offset)
        for offset in offsets
    ]
    assert_rows_equal(
        salvage_rows(parse(spark, lines)).select(BOOKING_RECORD.names), expected
    )


def test_salvaged_rows_are_distinct_and_match_their_source_line(spark, data_dir):
    corrupt_by_id = {
        row.line_id: row for row in quarantine_booking_lines(spark, data_dir).collect()
    }
    salvaged = salvage_corrupt_lines(spark, data_dir).collect()
    assert 0 < len(salvaged) == len({row[: len(BOOKING_RECORD)] for row in salvaged})
    for row in salvaged:
        for value in (row[name] for name in PASSENGER_FLIGHT_COLUMNS):
            serialized_forms = (
                value,
                json.dumps(value),
                json.dumps(value, ensure_ascii=False),
            )
            assert any(
                form in corrupt_by_id[row.line_id].raw_line for form in serialized_forms
            )
