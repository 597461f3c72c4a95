"""Tests for column expressions. All inputs, including the malformed JSON, are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.made_up import create_df, utc_datetime
from viewlake.functions import json_text, labels, numbers, times
from viewlake.schemas import COUNT, FLAG, NUMBER, TEXT, struct

RECORD_SCHEMA = struct(n=COUNT, name=TEXT, device=struct(mobile=FLAG))


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict):
        df = create_df(spark, "text string", [(text,) for text in cases])
        results = df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_instant_requires_valid_timestamp_with_time_zone(check):
    valid = {
        "2026-06-01T02:00:00Z": utc_datetime("2026-06-01T02:00:00"),
        "2026-06-01T02:00:00.25+05:30": utc_datetime("2026-05-31T20:30:00.25"),
        "2024-02-29T23:00:00-08:00": utc_datetime("2024-03-01T07:00:00"),
    }
    malformed = [
        None,
        "",
        "n/a",
        "2026",
        "2026-06-01",
        "2026-06-01T02:00:00",
        "2026-06-01 02:00:00Z",
    ]
    invalid = [
        "2026-02-30T00:00:00Z",
        "0000-00-00T00:00:00Z",
        "2026-06-01T25:00:00Z",
        "2026-06-01T02:00:00Z\n",
    ]
    check(times.parse_instant, valid | dict.fromkeys(malformed + invalid))


def test_parse_date_requires_valid_iso_date(check):
    invalid = [
        None,
        "",
        "2026",
        "2026-6-1",
        "2026-06-1 ",
        " 2026-6-01",
        "2026-02-29",
        "0000-01-01",
        "2026-06-01T00",
    ]
    check(times.parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_dates_and_hours_use_utc_before_and_after_epoch(check):
    date_cases = {
        "2026-06-01T23:59:59.999Z": date(2026, 6, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    check(lambda text: times.utc_date(times.parse_instant(text)), date_cases)
    hour_cases = {"2026-06-01T05:29:00+05:30": utc_datetime("2026-05-31T23:00")}
    check(lambda text: times.utc_hour(times.parse_instant(text)), hour_cases)
    check(
        lambda text: times.utc_midnight(times.parse_date(text)),
        {"2040-01-01": utc_datetime("2040-01-01")},
    )
    check(lambda text: times.date_key(times.parse_date(text)), {"2026-06-04": 20260604})


def test_parses_numbers_counts_and_flags(check):
    non_numeric = dict.fromkeys([None, "", "NaN", "Infinity", "12d", "1,5", "true"])
    check(numbers.parse_number, {"0.25": 0.25, "-1e-2": -0.01, "7": 7.0} | non_numeric)
    check(
        numbers.parse_count,
        {"12.7": 12, "-12.7": -12, "1e3": 1000, str(2**63 - 1): 2**63 - 1}
        | non_numeric,
    )
    check(numbers.parse_count, {str(2**63): None})
    check(numbers.parse_flag, {"true": True, "false": False, "yes": None, "1": None})


def test_channel_uses_first_matching_rule(check):
    check(
        labels.channel,
        {
            "myYOUTUBEcut": "YouTube",
            "facebook, YouTube": "YouTube",
            "FaceBook": "Facebook",
        },
    )
    check(labels.channel, dict.fromkeys(["you tube", "", None], "Unknown"))
    check(
        lambda title: labels.channel(title, [("mail", "Email")]),
        {"Mailing": "Email", "youtube": "Unknown"},
    )


def test_normalizes_embed_hosts_and_email_addresses(check):
    check(
        labels.embed_site,
        {
            "HTTPS://WWW.A.example:8/x": "www.a.example",
            "http://a.example#x": "a.example",
        },
    )
    check(
        labels.embed_site,
        dict.fromkeys(["https:///x", "ftp://a.example", " http://a.example", "", None]),
    )
    check(
        labels.mail_address,
        {
            " ÉA@Example.com ": "Éa@example.com",
            "\ta@b": "\ta@b",
            "  ": None,
            None: None,
        },
    )


def test_body_must_be_single_well_formed_json_value(check):
    malformed = [
        None,
        "",
        "[1",
        '[{"a":1}',
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "<html>",
        '{"a":1}}',
    ]
    malformed += [
        '[{"a":1}],"x":1',
        '[1],"value":[1,2,3]',
        '{"a":1},"b":2',
        '{},"b":{}',
        '[1]},"x":{"y":[2]',
        "[1]}}",
    ]
    check(json_text.array_length, {"[]": 0, ' [{"a":[1]},\n{}] ': 2, '[1,null,"x"]': 3})
    check(json_text.array_length, dict.fromkeys(["{}", *malformed]))
    check(json_text.is_object, {"{}": True, ' {"a":1}': True})
    check(
        json_text.is_object, dict.fromkeys(["[{}]", "null", '"{}"', *malformed], False)
    )


def test_type_mismatch_nulls_only_affected_field_or_element(check):
    def parse_typed_records(body):
        return F.transform(
            json_text.parse_array_records(body, RECORD_SCHEMA),
            lambda record: json_text.cast_to_schema(record, RECORD_SCHEMA),
        )

    def make_record(n=None, name=None, device=None):
        return {"n": n, "name": name, "device": device}

    cases = {
        '[{"n":"3.9","name":7,"new":1,"device":{"mobile":true}}]': [
            make_record(3, "7", {"mobile": True})
        ],
        '[{"n":"x","device":"phone","name":"a"},{"n":2}]': [
            make_record(name="a"),
            make_record(2),
        ],
        '[5,"{\\"n\\":1}",{"n":1}]': [None, None, make_record(1)],
        '{"n":1}': None,
    }
    check(parse_typed_records, cases)


def test_parse_object_record_gives_same_result_with_or_without_type_coercion(check):
    schema = struct(n=COUNT, name=TEXT, curve=ArrayType(NUMBER))
    expected = {"n": 3, "name": "7", "curve": [1.0, None, 0.5]}
    equivalent_bodies = [
        '{"n":3,"name":7,"curve":[1,null,0.5],"new":{}}',
        '{"n":3.9,"name":"7","curve":[1,null,0.5]}',
        '{"n":"3","name":"7","curve":["1","NaN",5e-1]}',
        '{"n":3,"name":"7","curve":[1,"Infinity",0.5]}',
    ]
    invalid_cases = {
        '{"n":"","curve":"flat"}': dict.fromkeys(expected)
    } | dict.fromkeys([None, "[{}]", '{"n":3', "{} x"])
    check(
        lambda body: json_text.parse_object_record(body, schema),
        dict.fromkeys(equivalent_bodies, expected) | invalid_cases,
    )


def test_layouts_infer_json_types_and_keep_last_duplicate_key(check):
    def get_field_types(body):
        return F.map_from_entries(
            json_text.layout_fields(json_text.extract_record_layouts(body)[0])
        )

    body = '{"a":1,"s":"12","e":"","q\\" x":"{","o":{"k":1,"k":2},"l":[],"b":false,"n":-1.5,"a":null}'
    string_fields = [(name, "string") for name in ("s", "e", 'q" x')]
    check(
        get_field_types,
        {
            body: [
                *string_fields,
                ("o", "object"),
                ("l", "array"),
                ("b", "boolean"),
                ("n", "number"),
                ("a", "null"),
            ]
        },
    )
