"""Small synthetic edge-case datasets for all stored tables: nulls, ties, hot keys and malformed messages.

Values come from short lists and timestamps from a coarse grid, so rows often fall exactly on the boundary of a
window, cooldown or range. One author, one hashtag and one text each account for about a third of the rows.
"""

import json
import random
from datetime import timedelta, timezone

import pyarrow.parquet as pq

from postlytics.schemas import STORED_TABLES
from tests.support import arrow_table, timestamp_at

DAY = 86_400
USERS = ["bot"] * 7 + [
    "ana",
    "Ana",
    "luis",
    "eva_2",
    "zoe",
    "noa",
    "ivo",
    "",
    "ñu",
    "😀" * 100,
    "u" * 101,
    None,
]
TAGS = ["#hot"] * 7 + [
    "#Día",
    "#dia",
    "#día",
    "dia ",
    "#b",
    "#c",
    "#￮",
    "#😀",
    "#",
    "",
    "#" * 256,
    None,
]
WORDS = "genial GENIAL feliz increíble gran odio mal mal, ¡triste! PÉSIMO peor casa sol mar río año 42 :( .* 100% " "@bot @Ana @luis: @eva_2 @zoe@noa @ivo @ #Hot #día #nuevo x#b suicidios".split() + [
    "me quiero morir",
    "FIN DE TODO",
    "fin  de\ttodo",
    "depresión grave",
    "hacerme dano",
    "bueno\xa0feo",
    'a\n"\\',
]
LABELS = ["positivo", "negativo", "neutro"] * 3 + ["mixto", "Positivo", "neutro ", None]
LIKES_VALUES = [
    "0",
    "5",
    "5",
    "+7",
    " 12 ",
    "-3",
    "2147483647",
    "3000000000",
    "1.2k",
    "1.0",
    "",
    9,
    None,
]
FLAGS = ["false"] * 6 + ["true", "true", True, "True", "1", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[]",
    "{}",
    "ping",
    '{"user":"cut',
    '[{"user":"a"}]',
    '{"user":"a"} x',
]
TERMS = [
    "genial",
    " SOL ",
    "sol",
    "mal,",
    ":(",
    ".*",
    "%",
    "\\",
    "quiero",
    "quiero morir",
    "ro mo",
    "",
    " ",
    None,
]


def write_edge_case_tables(folder):
    for name, records in _EdgeCaseTableBuilder(random.Random(11)).build().items():
        pq.write_table(
            arrow_table(STORED_TABLES[name], records), folder / f"{name}.parquet"
        )


class _EdgeCaseTableBuilder:
    def __init__(self, chance):
        self.chance = chance
        self.pick = chance.choice

    def build(self):
        archive = self.numbered(self.archived_post, 900)
        reviews = self.numbered(lambda: self.review(archive), 900)
        kinds = ["positive", "negative", "sensitive"]
        return {
            "post_messages": self.topic(
                self.post, 1200, lambda: self.chance.randrange(40) * 300
            ),
            "trend_messages": self.topic(self.trend, 500, self.history_second),
            "sentiment_messages": self.topic(self.sentiment, 200, self.history_second),
            "alert_messages": self.topic(
                lambda _: {"user": self.pick(USERS), "text": self.text()},
                100,
                lambda: 0,
            ),
            "raw_posts": archive,
            "trending_hashtags": self.numbered(self.trend_row, 500),
            "sentiment_analysis": self.numbered(
                lambda: self.sentiment_row(archive), 300
            ),
            "alert_events": self.numbered(self.alert_row, 200),
            "post_reviews": reviews + reviews[:90],
            "word_lists": [
                (self.pick("abc"), self.pick(kinds), self.pick(TERMS))
                for _ in range(70)
            ],
        }

    def numbered(self, make_row, count):
        return [
            (row_id, *make_row())
            for row_id in self.chance.sample(range(-50, 3 * count), count)
        ]

    def rarely_null(self, value):
        return None if self.chance.random() < 0.04 else value

    def text(self):
        words = " ".join(self.chance.choices(WORDS, k=self.chance.randrange(7)))
        return self.rarely_null(self.pick([words, words, "odio todo"]))

    def history_second(self):
        return (
            self.pick(
                [
                    -self.chance.randrange(29) * DAY,
                    -3600,
                    -self.chance.randrange(4) * 3600,
                ]
            )
            + self.nudge()
        )

    def nudge(self):
        return self.pick([0, 0, 0, -0.000001, 0.5, 1, 10, 30, 60])

    def history_time(self):
        return self.rarely_null(timestamp_at(self.history_second()))

    def topic(self, make_payload, count, arrival):
        offsets = [0, 65_500, 2**32 - 40]
        sent_payloads = ["{}"]

        def make_message():
            arrival_seconds = arrival()
            partition = self.chance.randrange(3)
            offsets[partition] += self.pick([1, 1, 1, 2, 9])
            fields = {
                name: value
                for name, value in make_payload(arrival_seconds).items()
                if self.chance.random() > 0.02
            }
            value = json.dumps(fields, ensure_ascii=self.chance.random() < 0.5)
            sent_payloads.append(
                self.chance.choices(
                    [value, self.pick(sent_payloads), self.pick(MALFORMED_PAYLOADS)],
                    [88, 8, 4],
                )[0]
            )
            return (
                partition,
                offsets[partition],
                timestamp_at(arrival_seconds + self.nudge()),
                self.pick(USERS),
                sent_payloads[-1],
            )

        return self.numbered(make_message, count)

    def post(self, arrival):
        event_time = timestamp_at(
            arrival - self.pick([0, 0, 0, 0, 0, 1, 10, 60, 61, 600, 1800, -5, -6])
        )
        millis = int(event_time.timestamp()) * 1000 + self.pick([0, 999])
        edge_case_timestamps = [
            millis,
            str(millis // 1000),
            "-1",
            "253402300800000",
            "ayer",
            None,
        ]
        return {
            "user": self.pick(USERS),
            "text": self.text(),
            "hashtag": self.pick([*TAGS, "#Nuevo", "#nuevo"]),
            "likes": self.pick(LIKES_VALUES),
            "timestamp": self.pick([str(millis)] * 60 + edge_case_timestamps),
            "sensitive": self.pick(FLAGS),
            **self.pick([{}] * 9 + [{"geo": {"lat": 1.5}, "User": [1]}]),
        }

    def trend(self, arrival):
        start = timestamp_at(arrival // 10 * 10).astimezone(
            timezone(timedelta(hours=self.pick([0, 0, -5])))
        )
        return {
            "hashtag": self.pick([*TAGS, "#d", "#e", "#f"]),
            "post_count": self.pick([6, 6, 7, 8, 9, 40, "n/d", "7", 7.5, None]),
            "total_likes": self.pick([0, 3, 5_000_000_000, "n/d", None]),
            "window_start": self.pick(
                [start.isoformat()] * 12 + ["2025-02-28T23:00:00", "n/d"]
            ),
        }

    def sentiment(self, _arrival):
        return {
            "hashtag": self.pick(TAGS),
            "score": "n/d",
            "sentiment": self.pick(LABELS),
            "text": self.text(),
        }

    def archived_post(self):
        tags = self.chance.choices(TAGS, k=self.pick([0, 1, 1, 2, 3]))
        user_id = self.rarely_null(self.pick(["", "u1", "u1", "u2", "u3", "u4"]))
        return (
            user_id,
            self.pick(USERS),
            self.text(),
            self.rarely_null(tags),
            self.history_time(),
            self.history_time(),
        )

    def trend_row(self):
        start_seconds = self.history_second() // 10 * 10
        start, end = (
            self.rarely_null(timestamp_at(start_seconds + offset))
            for offset in (0, self.pick([30, 30, 10, 0, 7200]))
        )
        return (
            self.pick(TAGS),
            self.pick([6, 7, 8, 40, None]),
            start,
            end,
            self.history_time(),
        )

    def sentiment_row(self, archive):
        post_id, _, _, text, _, posted_at, _ = self.pick(archive)
        scored_at = posted_at and posted_at + timedelta(
            seconds=self.pick([0, 1, 60, 60.000001, -1])
        )
        return (
            self.pick([post_id] + [None] * 9),
            text,
            self.pick(LABELS),
            self.pick([0.8, 0.95]),
            scored_at,
            None,
        )

    def alert_row(self):
        return (
            self.pick(["u9"] + [None] * 9),
            self.pick(USERS),
            self.text(),
            "motivo",
            self.history_time(),
            None,
        )

    def review(self, archive):
        post_id = self.pick([self.pick(archive)[0]] * 20 + [10**9])
        return (
            post_id,
            "r",
            self.pick(LABELS),
            self.pick([True, False, False, None]),
            None,
        )
