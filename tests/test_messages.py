"""Tests for message decoding and encoding. The malformed values are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest

from postlytics.operators.messages import (
    decode_posts,
    decode_trends,
    encode_archive,
    encode_post_message,
    encode_trend_message,
)
from postlytics.operators.trends import TrendRule, trending_windows
from tests.support import timestamp_at, make_df, make_messages, post, make_posts, rows

POST_FIELDS = ("username", "text", "hashtag", "likes", "event_time", "sensitive")


def test_decoding_preserves_text_and_truncates_time_to_seconds(spark):
    decoded = make_posts(
        spark,
        [
            post(
                " Día\t😀 ",
                "Ana",
                "#X ",
                second=1.999,
                likes="3",
                sensitive="True",
                extra=[1],
            )
        ],
    )
    assert rows(decoded, *POST_FIELDS) == [
        ("Ana", " Día\t😀 ", "#X ", 3, timestamp_at(1), "True")
    ]


def test_unquoted_values_parse_as_strings_and_field_names_are_case_sensitive(spark):
    value = '{"User":"a", "text":12, "likes":7, "timestamp":1740787212000, "sensitive":true}'
    assert rows(make_posts(spark, [value]), *POST_FIELDS) == [
        (None, "12", None, 7, timestamp_at(12), "true")
    ]


@pytest.mark.parametrize(
    "value",
    [
        None,
        "",
        "ping",
        "42",
        "null",
        "{'user':'a'}",
        '{"user":"a","text":"',
        f"[{post()}]",
        post() + "x",
        post() * 2,
    ],
)
def test_payload_other_than_single_json_object_is_unreadable(spark, value):
    assert rows(make_posts(spark, [value]), "readable", *POST_FIELDS) == [
        (False, *[None] * 6)
    ]


def test_json_injection_cannot_escape_parsing_wrapper(spark):
    values = [
        '{"user":"a","text":"suicidio"}],"x":[1',
        '{"user":"a","text":"b"}],"ended":true} junk',
        '],"items":[{"user":"z","text":"q"}',
        '{"user":"a"},"ended":true} junk',
        '{"user":"a"},"x":[1]',
        '{"user":"a","text":"[1]","x":[[]]}',
    ]
    assert rows(make_posts(spark, values).where("readable"), "text") == [("[1]",)]


def test_unquoted_numbers_preserve_original_formatting(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0.10E-2",
        "0.12345678901234567890123",
        "12345678901234567890123",
    ]
    values = [
        f'{{"user" : {number},"text":"\\"text\\":1.50"}}'
        for number in [*numbers, "01.5", "1.", "1.5.5"]
    ]
    decoded = make_posts(spark, values).where("readable")
    assert rows(decoded, "message_id", "username", "text") == [
        (*pair, '"text":1.50') for pair in enumerate(numbers)
    ]


@pytest.mark.parametrize("only", [None, ["likes"]], ids=["all fields", "one field"])
def test_readable_flag_matches_strict_parser_on_fuzzed_payloads(spark, only):
    rng = random.Random(1)
    valid_values = [
        post("é \n", likes=12, geo={"at": [1, 2.5, None]}),
        '{"text":"a","user":{"n":[1]}}',
        '{"text":"a"}',
    ]
    noise = [
        *'{}[]",:\\ \t\n\x00-.e/0',
        "null",
        ",null]",
        "true",
        '],"x":[',
        ',"ended":true}',
        ',"x":1',
    ]

    def mutate(value):
        pos = rng.randrange(len(value) + 1)
        return value[:pos] + rng.choice(
            ["", value[pos + 1 :], rng.choice(noise) + value[pos:], value[pos:]]
        )

    def is_json_object(value):
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    values = sorted(
        {mutate(mutate(mutate(rng.choice(valid_values)))) for _ in range(40_000)}
    )
    readable_values = {
        value
        for (value,) in rows(
            decode_posts(make_messages(spark, values), only).where("readable"),
            "msg_value",
        )
    }
    assert readable_values == set(filter(is_json_object, values))


def test_likes_must_be_a_32_bit_integer(spark):
    cases = {
        " 12 ": 12,
        "+7": 7,
        "-3": -3,
        "007": 7,
        "3000000000": None,
        "1.0": None,
        "1.2k": None,
        "5\n": None,
    }
    decoded = make_posts(spark, [post(likes=likes) for likes in cases])
    assert rows(decoded, "message_id", "likes") == list(enumerate(cases.values()))


def test_event_time_must_be_between_years_1970_and_9999(spark):
    cases = {
        "0": datetime(1970, 1, 1, tzinfo=UTC),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        **dict.fromkeys(["-1", "253402300800000", "9" * 30, "1.7e12", "ayer"]),
    }
    decoded = make_posts(spark, [post(timestamp=millis) for millis in cases])
    assert rows(decoded, "message_id", "event_time") == list(enumerate(cases.values()))


def test_invalid_count_becomes_null_without_affecting_other_fields(spark):
    counts = ["n/d", "7", "", 7.5, [7], {"n": 7}, 10**30]
    values = [
        json.dumps({"post_count": count, "hashtag": "#x", "total_likes": 2})
        for count in counts
    ]
    decoded = decode_trends(make_messages(spark, values))
    assert rows(decoded, "hashtag", "post_count", "total_likes") == [
        ("#x", None, 2)
    ] * len(counts)


def test_window_start_parses_as_instant_and_requires_time_zone(spark):
    cases = {
        **dict.fromkeys(
            [
                "2025-03-01T00:00:00.000Z",
                "2025-02-28T19:00:00-05:00",
                "2025-03-01T01:00+01:00",
            ],
            timestamp_at(0),
        ),
        **dict.fromkeys(
            ["2025-03-01T00:00:00", "2025-03-01", "2025-02-30T00:00:00Z", "now"]
        ),
    }
    decoded = decode_trends(
        make_messages(spark, [json.dumps({"window_start": start}) for start in cases])
    )
    assert rows(decoded, "message_id", "window_start") == list(
        enumerate(cases.values())
    )


def test_encode_decode_round_trip(spark):
    originals = make_posts(
        spark,
        [
            post('a"\\\n\x01 é😀' * 3000, likes="-3", sensitive="true"),
            post("", None, None),
            "{}",
        ],
    )
    assert rows(
        decode_posts(originals.select(encode_post_message())), *POST_FIELDS
    ) == rows(originals, *POST_FIELDS)


def test_encode_archive_uses_first_hashtag_and_omits_null_fields(spark):
    archive = make_df(
        spark,
        "raw_posts",
        [
            (1, "u", "ana", "sí\n", [None, "", "#b"], timestamp_at(0.0019), None),
            {"post_id": 2},
        ],
    )
    assert rows(encode_archive(archive)) == [
        (
            1,
            "ana",
            '{"user":"ana","text":"sí\\n","hashtag":"","timestamp":"1740787200001"}',
        ),
        (2, None, "{}"),
    ]


def test_trend_messages_use_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Bogota"})
    windows = trending_windows(
        make_posts(spark, [post(likes=None)]), TrendRule(30, 30, 0)
    )
    bounds = '"window_start":"2025-03-01T00:00:00.000Z","window_end":"2025-03-01T00:00:30.000Z"'
    assert rows(windows.select(encode_trend_message())) == [
        ("#x", f'{{"hashtag":"#x","post_count":1,{bounds}}}')
    ]
