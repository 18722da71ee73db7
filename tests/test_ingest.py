"""Tests for JSON feed and CSV sheet ingestion."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows
from tests.support.json_by_hand import (
    BAD_JSON,
    parse,
    parse_status_and_ticket,
    walk_json,
)
from tillroll.functions.outsized_json import load
from tillroll.ingest.feed_schema import (
    load_with_inferred_schema,
    profile_fields,
    raw_feed_inferred_load,
    raw_feed_schema_profile,
)
from tillroll.ingest.raw_feed import load_feed, raw_feed_load
from tillroll.ingest.sheets import load_sheets
from tillroll.ingest.undeclared import TRAFFIC_BY_LANE_SQL, register_undeclared
from tillroll.schema import DEMAND_SHEET_SCHEMA, RAW_FEED_SCHEMA
from tillroll.streaming.feed import FuelFromFeed, stream_raw_fuel_sales


@pytest.fixture(scope="module")
def messages(duck):
    return duck.sql("SELECT DISTINCT * FROM pos_raw_feed").to_arrow_table().to_pylist()


def _make_feed_df(spark, bodies):
    """Build a raw feed DataFrame from synthetic message bodies, some of which are intentionally malformed."""
    envelope = {"site_id": "east", "received_at": datetime(2024, 3, 1)}
    return make_df(
        spark,
        [
            {"msg_id": msg_id, "body": body, **envelope}
            for msg_id, body in enumerate(bodies)
        ],
        RAW_FEED_SCHEMA,
    )


def _get_path(value, path):
    for name in path.split("."):
        value = value and value[name]
    return value


def _sum_non_null(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def _business_date(ticket):
    timestamp = _get_path(ticket, "trHeader.date")
    return timestamp and timestamp[:10]


def _summarize_ticket(ticket):
    items = _get_path(ticket, "trLines.trLine") or []
    payments = _get_path(ticket, "trPaylines.trPayline") or []
    header_paths = [
        "trHeader.trTickNum.trSeq",
        "trHeader.cashier.value",
        "trHeader.duration",
        "trValue.trTotWTax",
    ]
    return (
        ticket["type"],
        _business_date(ticket),
        *(_get_path(ticket, path) for path in header_paths),
        len(items),
        len(payments),
        _sum_non_null(_get_path(line, "trlQty") for line in items),
        _sum_non_null(
            _get_path(discount, "PPGTotDisc")
            for line in items
            for discount in _get_path(line, "trloPPGDisc") or []
        ),
    )


def test_feed_parsing_and_quarantine_match_reference_implementation(
    spark, data_dir, messages, target
):
    summary_df = raw_feed_load(spark, data_dir, target)

    expected_summary = []
    expected_documents = {}
    expected_quarantine = {}
    for message in messages:
        status, ticket = parse_status_and_ticket(message["body"])
        ticket_summary = _summarize_ticket(ticket) if ticket else (None,) * 10
        expected_summary.append(
            (message["msg_id"], message["site_id"], status, *ticket_summary)
        )
        if ticket:
            expected_documents[message["msg_id"]] = ticket
        else:
            expected_quarantine[message["msg_id"]] = message["body"]

    def read_column_by_msg_id(table, column):
        return {
            row["msg_id"]: row[column]
            for row in ds.dataset(f"{target}/table={table}").to_table().to_pylist()
        }

    assert_same_rows(summary_df, expected_summary)
    assert read_column_by_msg_id("documents", "trans") == expected_documents
    assert read_column_by_msg_id("quarantine", "body") == expected_quarantine


def test_streaming_fuel_report_matches_reference_implementation(
    spark, data_dir, messages, target
):
    fuel_lines_by_key = defaultdict(list)
    expected_quarantine = []
    for message in messages:
        status, ticket = parse_status_and_ticket(message["body"])
        if not ticket:
            expected_quarantine.append((message["msg_id"], status, message["body"]))
        for line in _get_path(ticket, "trLines.trLine") or []:
            if _get_path(line, "type") == "postFuel":
                fuel_lines_by_key[
                    message["site_id"],
                    _business_date(ticket),
                    _get_path(line, "trlFuel.fuelProd.value"),
                ].append(line)

    def sum_abs(lines, path):
        return _sum_non_null(
            _get_path(line, path) and abs(_get_path(line, path)) for line in lines
        )

    totals = [
        (*key, sum_abs(lines, "trlLineTot"), sum_abs(lines, "trlFuel.fuelVolume"))
        for key, lines in fuel_lines_by_key.items()
    ]

    assert_same_rows(
        stream_raw_fuel_sales(spark, data_dir, target),
        [row for row in totals if row[3]],
    )
    assert_same_rows(
        FuelFromFeed(spark, target).quarantine().select("msg_id", "status", "body"),
        expected_quarantine,
    )


def test_schema_profile_counts_every_path_and_type(spark, data_dir, messages):
    value_counts = Counter()
    received_times = defaultdict(list)
    for message in messages:
        if isinstance(root := parse(message["body"]), dict):
            typed_paths = list(walk_json(root))
            value_counts.update(typed_paths)
            for typed_path in set(typed_paths):
                received_times[typed_path].append(message["received_at"])
    non_null_type_counts = Counter(
        path for path, json_type in value_counts if json_type != "null"
    )

    assert_same_rows(
        raw_feed_schema_profile(spark, data_dir),
        [
            (
                *typed_path,
                value_counts[typed_path],
                len(times),
                min(times),
                non_null_type_counts[typed_path[0]] > 1,
            )
            for typed_path, times in received_times.items()
        ],
    )


def test_regular_messages_are_profiled_without_python_udf(spark, monkeypatch):
    long_ticket = json.dumps({"lines": 3_000 * [{"dept": {"name": "[{"}}]})
    feed = _make_feed_df(spark, ['{"a.b": 1, "a": {"b": 2}}', "cut {", long_ticket])
    monkeypatch.setattr(type(feed), "mapInArrow", None)

    profile = profile_fields(feed).select("path", "json_type", "n_values", "n_messages")

    assert_same_rows(
        profile.filter("path LIKE 'a%'"),
        [("a", "object", 1, 1), ("a.b", "number", 2, 1)],
    )
    assert_same_rows(
        profile.filter("json_type = 'string'"),
        [("lines[].dept.name", "string", 3_000, 1)],
    )


def test_messages_exceeding_parser_limits_are_loaded_and_profiled(spark, target):
    oversized_values = ["[" * 1_100 + "]" * 1_100, f'"{"x" * 21_000_000}"']
    feed = _make_feed_df(
        spark,
        [
            '{"trans": {"type": "sale", "extra": %s}}' % value
            for value in oversized_values
        ],
    )

    assert_same_rows(
        load_feed(feed, target).select("status", "trans.type"), 2 * [("loaded", "sale")]
    )
    profile = {
        (row.path, row.json_type): row.n_messages
        for row in profile_fields(feed).collect()
    }
    assert profile["trans.type", "string"] == 2
    assert profile["trans.extra" + "[]" * 1_099, "array"] == 1


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*'[]{},:" \n-', '"a"', '"\\n"', '"a":', "1", "0", "1.5", "null", "NaN"]
        ),
        max_size=9,
    )
)
def test_oversized_json_parser_matches_stdlib_parser(tokens):
    try:
        actual = load("".join(tokens))
    except ValueError:
        actual = BAD_JSON
    expected = parse("".join(tokens))

    assert (actual is BAD_JSON) == (expected is BAD_JSON)
    assert (
        actual is BAD_JSON or json.loads(json.dumps(actual, default=float)) == expected
    )


def _is_equivalent_json(stored, sent) -> bool:
    """Return whether two JSON values match, allowing an object to be stored as a single-element array."""
    if isinstance(stored, list) and isinstance(sent, dict | list):
        elements = [sent] if isinstance(sent, dict) else sent
        return len(stored) == len(elements) and all(
            map(_is_equivalent_json, stored, elements)
        )
    if isinstance(stored, dict) and isinstance(sent, dict):
        return stored.keys() == sent.keys() and all(
            _is_equivalent_json(stored[name], sent[name]) for name in sent
        )
    return stored == sent and isinstance(stored, bool) == isinstance(sent, bool)


def test_schema_inference_preserves_all_message_values(
    spark, data_dir, messages, capsys
):
    documents = dict(
        raw_feed_inferred_load(spark, data_dir).select("msg_id", "document").collect()
    )

    assert "trLine: array" in capsys.readouterr().out
    assert documents.keys() == {message["msg_id"] for message in messages}
    for message in messages:
        assert _is_equivalent_json(
            parse(documents[message["msg_id"]]), parse(message["body"])
        ), message["body"]


def test_schema_inference_preserves_rare_fields_omitted_from_schema(spark, target):
    wide_body = json.dumps({f"key{i}": i for i in range(1_100)})
    bodies = [
        *200 * ['{"line": {"n": 1}}'],
        '{"line": [{"n": 2}, {"n": 3}]}',
        *2 * [wide_body],
        '{"z": [1, "a"]}',
    ]

    loaded_rows = (
        load_with_inferred_schema(_make_feed_df(spark, bodies), target)
        .select("msg_id", "json")
        .collect()
    )

    assert [json.loads(text) for _, text in sorted(loaded_rows)] == list(
        map(json.loads, bodies)
    )


def test_schema_inference_prefers_most_frequent_type_and_keeps_unknown_fields(
    spark, target
):
    bodies = [
        '{"trans": {"lines": [{"n": 1}, {"n": 2.5}], "id": 7, "odd name.`": true, "code": 1}}',
        '{"trans": {"lines": {"n": 3, "note": "lone"}, "code": "A", "id": 8, "ID": 9}}',
        '{"trans": "pending"}',
        "cut off {",
    ]

    loaded_df = load_with_inferred_schema(_make_feed_df(spark, bodies), target).select(
        "body", "document.*"
    )

    fields = [
        "trans.lines.n",
        "trans.lines.note",
        "trans.id",
        "trans.`odd name.```",
        "to_json(trans.code)",
    ]
    assert_same_rows(
        loaded_df.selectExpr(*fields, "to_json(trans._rest)", "to_json(_rest)", "body"),
        [
            ([1.0, 2.5], [None, None], 7, True, "1", "{}", "{}", None),
            ([3.0], ["lone"], 8, None, '"A"', '{"ID":9}', "{}", None),
            (*6 * [None], '{"trans":"pending"}', None),
            (*7 * [None], "cut off {"),
        ],
    )


def test_loads_feed_with_no_json_objects(spark, target):
    assert_same_rows(
        load_with_inferred_schema(_make_feed_df(spark, ["[1]", None]), target).select(
            "json"
        ),
        [("[1]",), (None,)],
    )


def test_sql_can_query_undeclared_fields(spark, capsys):
    headers = [
        {"register": {"lane": 2, "selfService": True}, "duration": "10.5"},
        {"register": {"lane": "2", "selfService": "TRUE"}, "duration": 20},
        {"register": {"lane": 2.5, "selfService": 1}, "duration": "1e3"},
        {"register": "none", "duration": True},
    ]
    tickets = [
        *({"trHeader": header, "receiptNote": None} for header in headers),
        {"receiptNote": [], "once": 7},
        "no",
    ]

    register_undeclared(
        _make_feed_df(spark, [json.dumps({"trans": ticket}) for ticket in tickets]),
        preview=True,
    )

    assert "|-- once: long" in capsys.readouterr().out
    assert_same_rows(
        spark.sql(TRAFFIC_BY_LANE_SQL),
        [("east", 2, True, 2, 0, 15.25), ("east", None, None, 3, 1, None)],
    )
    assert spark.sql("SELECT sum(trans:once::int) FROM sourceDocuments").first()[0] == 7


def test_sql_preserves_all_values_of_oversized_messages(spark):
    note, zeros = "x" * 4_000_001, "0" * 4_000_000
    tickets = [
        {"receiptNote": note},
        {
            "receiptNote": None,
            "trHeader": {"register": {"lane": f"2.{zeros}"}, "duration": f"1.5{zeros}"},
        },
        {"receiptNote": json.loads("[" * 250 + "7" + "]" * 250)},
        {"receiptNote": "short"},
    ]
    bodies = [json.dumps({"trans": ticket}) for ticket in tickets]

    register_undeclared(_make_feed_df(spark, bodies))

    assert_same_rows(
        spark.sql(TRAFFIC_BY_LANE_SQL),
        [("east", None, None, 3, 3, None), ("east", 2, None, 1, 0, 1.5)],
    )
    raw_values_df = spark.sql(
        "SELECT msg_id, body, long_values['/trans/receiptNote'] FROM sourceDocuments"
    )
    assert_same_rows(
        raw_values_df,
        [
            (0, bodies[0], note),
            (1, bodies[1], None),
            (2, bodies[2], None),
            (3, None, None),
        ],
    )


def test_sheet_lines_are_parsed_or_quarantined_verbatim(spark, target):
    csv_text = 'header\r\n15,2.5,50,"Mon, ""x""",20\r\n\r\n15,5%,50,Monday,20\r\n15,,50,Monday,20\r\n15,5'

    load_sheets(
        make_df(
            spark,
            [{"sheet_id": 1, "site_id": "east", "csv_text": csv_text}],
            DEMAND_SHEET_SCHEMA,
        ),
        target,
    )

    observations = spark.read.parquet(f"{target}/table=observations").select(
        "line_no", "QtySold", "Discount", "Day"
    )
    assert_same_rows(observations, [(2, 15, 2.5, 'Mon, "x"')])
    assert_same_rows(
        spark.read.parquet(f"{target}/table=quarantine").select(
            "line_no", "status", "line"
        ),
        [
            (4, "bad_number", "15,5%,50,Monday,20"),
            (5, "missing", "15,,50,Monday,20"),
            (6, "field_count", "15,5"),
        ],
    )
