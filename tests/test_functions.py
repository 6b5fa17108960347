"""Test column functions against Python's parsing and serialization. Malformed JSON is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_dataframe
from tests.comparing import as_tuples
from visitflow.functions.diagnoses import clean_code, fold_code
from visitflow.functions.json_reading import (
    integer_value,
    string_value,
    truncated_number,
    with_strict_json,
)
from visitflow.functions.json_writing import (
    indented_json_object,
    json_array_agg,
    json_object,
    json_safe,
)
from visitflow.functions.text import count_from_text, day_from_text
from visitflow.session import changed_settings, prepare_session

JSON_FRAGMENTS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    " ",
    '"',
    '"a"',
    '"a":1',
    "1",
    "0",
    "-",
    "null",
    "[]",
]


def apply_column_function(spark, column_fn, cases: dict) -> dict:
    df = make_dataframe(spark, [(text,) for text in cases], "text string")
    return dict(as_tuples(df.select("text", column_fn(F.col("text")).alias("result"))))


def is_strict_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_parses_counts_from_text(spark):
    valid = {
        None: 0,
        "": 0,
        "007": 7,
        " 2.9 ": 2,
        "-0.5": 0,
        "-3.9": -3,
        "9" * 12: 10**12 - 1,
    }
    invalid = dict.fromkeys(
        [" ", "+1", "1.", ".5", "1e3", "1,0", "๓", "1\n", "\t1", "1" * 13]
    )
    assert (
        apply_column_function(spark, count_from_text, valid | invalid)
        == valid | invalid
    )


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2026-02-29",
        "2026-4-01",
        "2026-04-01 ",
        "2026-04-01\n",
        "0000-01-01",
        "2026",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert apply_column_function(spark, day_from_text, cases) == cases


def test_diagnosis_code_normalization_is_ascii_only(spark):
    fold_cases = {" e11.9  ": " E11.9", "i10\n": "I10\n", "ı10ß": "ı10ß", " ": ""}
    clean_cases = {" e11.9  ": "E119", "i10\n": "I10", "ı10ß": "10", " .": None}
    assert apply_column_function(spark, fold_code, fold_cases) == fold_cases
    assert apply_column_function(spark, clean_code, clean_cases) == clean_cases


@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6).map("".join), min_size=200
    )
)
def test_json_validation_matches_strict_python_parser(spark, texts):
    edge_cases = [
        '{"a":1} x',
        "[1]]",
        "1,2",
        "{'a':1}",
        "[NaN]",
        "[1,]",
        '"a\tb"',
        '{"a":1,"a":2}',
    ]
    df = make_dataframe(spark, [(text,) for text in texts + edge_cases], "text string")
    validity_df = with_strict_json(df, "text", "value").select(
        "text", F.col("value").isNotNull()
    )
    assert [
        text
        for text, is_valid in as_tuples(validity_df)
        if is_valid != is_strict_json(text)
    ] == []


@pytest.mark.parametrize(
    ("text", "limit"),
    [
        ("repeat('1', n)", 1000),
        ("""'{"' || repeat('a', n) || '":1}'""", 50_000),
        ("repeat('[', n) || repeat(']', n)", 999),
        ("""'"' || repeat('a', n) || '"'""", 20_000_000),
    ],
)
def test_json_parser_enforces_documented_limits(spark, text, limit):
    df = spark.range(limit, limit + 2, numPartitions=1).selectExpr(
        "int(id) AS n", f"{text} AS t"
    )
    validity_df = with_strict_json(df, "t", "value").select(F.col("value").isNotNull())
    assert as_tuples(validity_df) == [(True,), (False,)]


def test_json_parsing_does_not_modify_session_config(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    session = spark.newSession()
    session.conf.set(conf_key, "false")
    with_strict_json(session.sql("SELECT '{}' AS text"), "text", "value")
    assert session.conf.get(conf_key) == "false"
    assert prepare_session(session).conf.get(conf_key) == "true"


def test_json_extractors_respect_value_types(spark):
    expected = [
        ("7", None, 7, 7),
        ("-2.9", None, None, -2),
        ("2.0", None, None, 2),
        ("1e2", None, None, 100),
        (str(2**63 - 1), None, 2**63 - 1, 2**63 - 1),
        (str(2**63), None, None, None),
        ("1e400", None, None, None),
        ('"7"', "7", None, None),
        ('"\\u0e01\\n"', "ก\n", None, None),
        ("true", None, None, None),
        ("[7]", None, None, None),
        ("null", None, None, None),
    ]
    parsed_df = with_strict_json(
        make_dataframe(spark, [row[:1] for row in expected], "text string"), "text", "v"
    )
    value_cols = (
        extract(F.col("v"))
        for extract in (string_value, integer_value, truncated_number)
    )
    assert as_tuples(parsed_df.select("text", *value_cols)) == expected


def test_json_array_agg_orders_elements_in_compact_and_indented_output(spark):
    records = [{"code": 'ก"\\/\n\t\x00😀 : ', "n": -3}, {"code": "}, {", "n": None}]
    reversed_rows = [(2, *records[1].values()), (1, *records[0].values())]
    df = make_dataframe(spark, reversed_rows, "at int, code string, n int")
    compact = json_array_agg(json_object(["code", "n"]), F.col("at"))
    indented = json_array_agg(
        indented_json_object(["code", "n"]), F.col("at"), indented=True
    )
    assert tuple(df.agg(compact, indented).first()) == (
        json.dumps(records, ensure_ascii=False, separators=(",", ":")),
        json.dumps(records, ensure_ascii=False, indent=2),
    )
    assert tuple(df.limit(0).agg(compact, indented).first()) == ("[]", "[]")


def test_serializes_plain_decimals_and_iso_timestamps_regardless_of_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 29, 2, 30)
    df = make_dataframe(
        spark,
        [
            (Decimal("3000"), dst_gap_timestamp),
            (Decimal("-0.0001"), datetime(2026, 1, 1, 0, 0, 0, 120_000)),
            (None, None),
        ],
        "qty decimal(18,4), at timestamp_ntz",
    )
    with changed_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        serialized = df.select(
            json_object([json_safe(field) for field in df.schema])
        ).collect()
    assert [text for (text,) in serialized] == [
        '{"qty":3000,"at":"2026-03-29T02:30:00"}',
        '{"qty":-0.0001,"at":"2026-01-01T00:00:00.120000"}',
        '{"qty":null,"at":null}',
    ]
