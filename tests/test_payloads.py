"""Test response classification and parsing. Malformed payloads are synthetic."""

import json
from itertools import product

import pytest

from skyledger.sources import catalogue_csv, element_json, responses, tables
from tests import brute_force
from tests.builders import (
    CSV_HEADER,
    NOT_MODIFIED_BODY,
    at,
    csv_payload,
    element,
    json_payload,
    json_record,
    listing,
    response,
    response_table,
)
from tests.compare import assert_same_rows, records

RECORD = json_record(element(1))
VALID_JSON = json_payload(element(1), element(2))
CSV_LINE = "SAT,2020-001A,1,PAY,+,AAA,2020-01-15,SITE,,95.6,53,552,548,2.5,,EA,ORB"


def parse(responses_df):
    elements_df = element_json.parse(
        responses.filter_usable_payloads(responses_df, responses.ELEMENTS)
    )
    catalogue_df = catalogue_csv.parse(
        responses.filter_usable_payloads(responses_df, responses.CATALOGUE)
    )
    rejected_df = responses.get_rejected_payloads(elements_df).union(
        responses.get_rejected_payloads(catalogue_df)
    )
    accepted_dfs = element_json.records(elements_df), catalogue_csv.records(
        catalogue_df
    )
    return map(records, (*accepted_dfs, rejected_df))


def parse_and_check_against_python(responses_df):
    """Return parsed rows and rejections after asserting they match Python's standard parsers."""
    results = list(parse(responses_df))
    for actual, expected in zip(
        results, brute_force.parse_responses(records(responses_df)), strict=True
    ):
        assert_same_rows(actual, expected, tolerance=0)
    return results


def parse_with_rejections_by_name(spark, source, payloads):
    responses_df = response_table(
        spark, (response(v, k, source=source) for k, v in payloads.items())
    )
    *rows_by_source, rejections = parse_and_check_against_python(responses_df)
    return rows_by_source[source == "satcat"], {
        r["name"]: (r["reason"], r["position"]) for r in rejections
    }


def payload_with_second_record(record):
    return json.dumps([RECORD, record, RECORD]).encode()


def lines(*data_lines, header=CSV_HEADER, end="\n"):
    return end.join([header, *data_lines]).encode()


def test_responses_are_classified_by_status_and_first_bytes(spark):
    cases = [
        ("gp", 200, b" \t\r\n[]", "ok", None),
        ("gp", 200, b"[\xff", "ok", None),
        ("satcat", 200, b"OBJECT_NAME,", "ok", None),
        ("gp", 403, b"\xff" + NOT_MODIFIED_BODY, "not_modified", None),
        ("gp", 403, NOT_MODIFIED_BODY.upper(), "error", "http_status"),
        ("satcat", 403, NOT_MODIFIED_BODY, "error", "http_status"),
        ("gp", 403, None, "error", "http_status"),
        ("gp", 500, b"[]", "error", "http_status"),
        ("gp", None, b"[]", "error", "transport"),
        ("gp", 200, b"No such group", "error", "unexpected_body"),
        ("gp", 200, b"x\n[]", "error", "unexpected_body"),
        ("gp", 200, b"\xef\xbb\xbf[]", "error", "unexpected_body"),
        ("gp", 200, None, "error", "unexpected_body"),
        ("satcat", 200, b" OBJECT_NAME,", "error", "unexpected_body"),
        ("other", 200, b"[]", "error", "unexpected_body"),
    ]
    responses_df = response_table(
        spark, (response(c[2], source=c[0], status=c[1]) for c in cases)
    )
    actual = [
        (row["outcome"], row["reason"])
        for row in records(responses.classify(responses_df))
    ]
    assert actual == [case[3:] for case in cases]


def test_json_is_parsed_losslessly_regardless_of_formatting(spark):
    edge_case_fields = {
        "OBJECT_NAME": ' Ünï "星" ',
        "OBJECT_ID": None,
        "BSTAR": "-1.5e-5",
        "EXTRA": {"a": [1]},
    }
    payloads = {
        "empty": b" [ ] \n",
        "indented": json.dumps([RECORD, RECORD], indent=2, sort_keys=True).encode(),
        "odd": json.dumps(
            [RECORD | edge_case_fields | {"NORAD_CAT_ID": str(2**62 + 1)}]
        ).encode(),
        "fraction": json_payload(element(2**62 + 1, at(microseconds=120))),
    }
    rows, rejections = parse_with_rejections_by_name(spark, "gp", payloads)
    assert (len(rows), rejections) == (4, {})


def test_single_error_rejects_entire_json_payload(spark):
    malformed_payloads = {
        "cut off": VALID_JSON[:-20],
        "text after": VALID_JSON + b" oops",
        "two arrays": VALID_JSON + b"," + VALID_JSON,
        "closed twice": VALID_JSON + b"]",
        "last comma": VALID_JSON[:-1] + b",]",
        "single quotes": VALID_JSON.replace(b'"', b"'"),
        "raw line break": VALID_JSON.replace(b"OBJECT 1", b"A\nB"),
        "form feed first": b"\f" + VALID_JSON,
        "bad item, then cut off": payload_with_second_record(5)[:-20],
    }
    invalid_records = {
        "number": 5,
        "null": None,
        "array": [RECORD],
        "record as text": json.dumps(RECORD),
        "no keys": {},
        "no name key": {k: v for k, v in RECORD.items() if k != "OBJECT_NAME"},
        "lower-case keys": {k.lower(): v for k, v in RECORD.items()},
        "null number": RECORD | {"BSTAR": None},
        "word for number": RECORD | {"INCLINATION": "53d"},
        "list for number": RECORD | {"REV_AT_EPOCH": [1]},
        "zoned epoch": RECORD | {"EPOCH": "2026-03-01T00:00:00Z"},
        "no such day": RECORD | {"EPOCH": "2026-02-30T00:00:00"},
        "nanoseconds": RECORD | {"EPOCH": "2026-03-01T00:00:00.1234567"},
    }
    payloads = malformed_payloads | {
        name: payload_with_second_record(record)
        for name, record in invalid_records.items()
    }
    rows, rejections = parse_with_rejections_by_name(
        spark, "gp", payloads | {"bytes": VALID_JSON[:-30] + b"\xff"}
    )
    assert rows == []
    assert rejections == {
        **dict.fromkeys(malformed_payloads, ("invalid_json", None)),
        **dict.fromkeys(invalid_records, ("bad_record", 1)),
        "bytes": ("invalid_encoding", None),
    }


def test_csv_columns_are_resolved_by_name_and_values_are_cleaned(spark):
    def reorder_fields(line, extra_field):
        first, *rest = line.split(",")
        return ",".join([first, extra_field, *reversed(rest)])

    payloads = {
        "header only": lines(),
        "blank lines": lines("", CSV_LINE, "", CSV_LINE, "", end="\r\n"),
        "reordered": lines(
            reorder_fields(CSV_LINE, "x"), header=reorder_fields(CSV_HEADER, "NOTE")
        ),
        "padded": lines(
            CSV_LINE.replace("SAT,", "\t SAT\N{NO-BREAK SPACE},").replace(
                ",1,", ", 1\t,"
            )
        ),
        "blank": lines(" ,, 1" + ", " * 14),
        "quoted": csv_payload(listing(1, object_name='A, "B"\r\n\nC'), listing(2)),
        "inch mark": lines(
            CSV_LINE.replace("SAT,", '12" BALL,'), CSV_LINE + ",surplus"
        ),
    }
    rows, rejections = parse_with_rejections_by_name(spark, "satcat", payloads)
    assert rejections == {}
    names = {row["object_name"] for row in rows}
    assert names == {"SAT", "", 'A, "B"\r\n\nC', "OBJECT 2", '12" BALL'}


def test_single_error_rejects_entire_csv_payload(spark):
    invalid_lines = {
        "short": CSV_LINE.removesuffix(",ORB"),
        "spaces only": "  ",
        "no id": CSV_LINE.replace(",1,", ",,"),
        "fractional id": CSV_LINE.replace(",1,", ",1.0,"),
        "word for number": CSV_LINE.replace("95.6", "N/A"),
        "no such day": CSV_LINE.replace("2020-01-15", "2021-02-29"),
        "quote left open": '"' + CSV_LINE,
    }
    multiline_record = CSV_LINE.replace("SAT,", '"two\nlines",')
    payloads = {
        name: lines(multiline_record, "", line, CSV_LINE)
        for name, line in invalid_lines.items()
    } | {
        "two columns": b"OBJECT_NAME,OBJECT_ID\nA,B\n",
        "bytes": lines(CSV_LINE) + b"\xe9",
    }
    rows, rejections = parse_with_rejections_by_name(spark, "satcat", payloads)
    assert rows == []
    assert rejections == dict.fromkeys(invalid_lines, ("bad_record", 3)) | {
        "two columns": ("missing_columns", None),
        "bytes": ("invalid_encoding", None),
    }


def test_quote_handling_matches_csv_module_for_all_short_strings(spark):
    cells = map("".join, product(['"', ",", "\n", "\r\n", " ", "é"], repeat=4))
    payloads = {
        repr(cell): lines(CSV_LINE.replace("SITE", cell), CSV_LINE) for cell in cells
    }
    rows, rejections = parse_with_rejections_by_name(spark, "satcat", payloads)
    assert rows and rejections


@pytest.mark.parametrize("source", ["gp", "satcat"])
def test_large_payload_is_parsed_without_truncation(spark, source):
    build_row, encode = (
        (element, json_payload) if source == "gp" else (listing, csv_payload)
    )
    payload = encode(
        *map(build_row, range(20_000)), build_row(-1, object_name='x"' * 50_000)
    )
    rows, _ = parse_with_rejections_by_name(spark, source, {"large": payload})
    assert len(rows) == 20_001


def test_parsed_sample_responses_match_python_parsers(spark, sample_tables):
    assert all(
        parse_and_check_against_python(tables.download_responses(spark, sample_tables))
    )
