"""Generate a small dataset of edge-case rows. All texts, names and malformed messages are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from postpulse.schema import LABELS
from postpulse.sources.tables import TABLE_SCHEMAS
from tests.support import create_arrow_table

LEXICON = {
    "good": 60,
    "great": 80,
    "best": 100,
    "bad": -60,
    "slow": -30,
    "terrible": -100,
    "meh": 0,
    "super": 50,
    "no": -10,
    "génial": 80,
    "плохо": -60,
    "well done": 60,
}
MODIFIERS = {
    "not": "negator",
    "no": "negator",
    "never": "negator",
    "very": "intensifier",
    "super": "intensifier",
}

_UNKNOWN_WORDS = [
    "génial",
    "今日",
    "match",
    "vote",
    ":)",
    ":(",
    "🔥",
    "42",
    "#Tag",
    "#tag_2",
]
_WORDS = [*LEXICON, *MODIFIERS, "GOOD", "isn't", "isn’t", "ПЛОХО", *_UNKNOWN_WORDS]
_SEPARATORS = [" ", " ", " ", ", ", "\n", "\t", "-", " ", "\r\n", '"', "\\", " "]
_TOPICS = [
    "Tech",
    "tech ",
    "",
    " ",
    "null",
    None,
    None,
    "音楽",
    "🎵",
    "ｔech",
    "a,b=c/d",
    "sport",
    "sport",
]
_INVALID_TIMESTAMPS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    1e30,
    -1e18,
    1_704_067_200_000.0,
    9_223_372_036.5,
]
_NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "soon",
    "1970-01-01",
    "1,5",
    "1d",
    "0x10",
    "\t5",
    "5\n",
    "٥",
    "1e",
]
_MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"not json",
    b"17",
    b"null",
    b'"beat"',
    b"{}",
    b'[{"text":"good"}]',
    b'{"text":"good","topic":',
    b'{"text":"good","timestamp":"x","topic":"cut',
    b'{"text":"good","topic":{"a":tru}}',
    b'{"Text":"good","topic":"tech"}',
    b'{"text":null,"extra":[],"timestamp":1}',
    b'{"text":42,"topic":7,"author":true,"timestamp":60}',
    b'{"text": {"body": "good", "n": [1, 2]}, "timestamp": "61"}',
    b'{"text":"good","timestamp":"NaN","client":{"text":"bad"}}',
    b'{"text":"good","timestamp":[1],"topic":"tech"}',
    b'{"text":"caf\xe9 good \xf0\x9f","topic":"tech","timestamp":-0.0}',
    b'{\n"text": "good",\r\n"timestamp": 1e2}',
]


def _random_text(rng: random.Random) -> str:
    length = rng.choices([0, 1, 3, 6, 400], weights=[5, 15, 40, 39, 1])[0]
    return "".join(rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(length))


def _random_topic(rng: random.Random) -> str | None:
    return "tech" if rng.random() < 0.8 else rng.choice(_TOPICS)


def _random_timestamp(rng: random.Random, progress: float) -> float | None:
    """Sample three days around the Unix epoch, with a gap, ties on bucket boundaries, and late and invalid values."""
    base_time = -130_000 + 250_000 * progress + (9_000 if progress > 0.6 else 0)
    delay = rng.choices([0, 599.5, 601, 90_000], weights=[90, 4, 5, 1])[0]
    candidates = [
        round(base_time - delay + rng.random(), 6),
        base_time // 300 * 300,
        0.0,
        rng.choice(_INVALID_TIMESTAMPS),
    ]
    return rng.choices(candidates, weights=[80, 10, 3, 7])[0]


def _random_log_time(rng: random.Random, index: int) -> datetime:
    """Return a log timestamp. Messages are about 11 seconds apart and slightly out of order, with two outages."""
    outage_delay = timedelta(minutes=(index > 900) * 11 + (index > 2_000) * 95)
    elapsed = timedelta(milliseconds=11_111 * index - rng.choice([0, 40_000]))
    return datetime(2024, 3, 20, 20, tzinfo=UTC) + elapsed + outage_delay


def _random_legacy_timestamp(
    rng: random.Random, index: int, timestamp: float | None
) -> str | None:
    return rng.choice(
        [
            str(timestamp),
            f" {timestamp} ",
            f"+{index}",
            f"{index}.5E2",
            ".5",
            "5.",
            "1e30",
            *_NON_NUMERIC_VALUES,
        ]
    )


def _posts(rng: random.Random, n_posts: int) -> list[tuple]:
    """Generate (text, author, topic, timestamp) rows with some duplicates. One author accounts for about a third."""
    posts: list[tuple] = []
    for index in range(n_posts):
        author = (
            "flood"
            if rng.random() < 0.33
            else rng.choice([None, "", "Ann", *(f"user{k}" for k in range(25))])
        )
        new_post = (
            _random_text(rng),
            author,
            _random_topic(rng),
            _random_timestamp(rng, index / n_posts),
        )
        posts.append(rng.choice(posts) if posts and rng.random() < 0.05 else new_post)
    return posts


def _random_message(rng: random.Random, post: tuple) -> bytes | None:
    if rng.random() < 0.1:
        return rng.choice(_MALFORMED_MESSAGES)
    fields = dict(zip(("text", "author", "topic", "timestamp"), post))
    if fields["timestamp"] is not None and not abs(fields["timestamp"]) < float("inf"):
        del fields["timestamp"]
    return json.dumps(fields, ensure_ascii=len(post[0]) % 2 == 0).encode()


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    ingest_seqs = sorted(rng.sample(range(-200_000, 900_000), 3_000))
    stored_posts = [
        (seq, text, topic, timestamp, rng.choice(LABELS))
        for seq, (text, _, topic, timestamp) in zip(ingest_seqs, _posts(rng, 3_000))
    ]
    payloads = [
        *_MALFORMED_MESSAGES,
        *(_random_message(rng, post) for post in _posts(rng, 2_600)),
    ]
    messages = [
        (3 * index, _random_log_time(rng, index), payload)
        for index, payload in enumerate(payloads)
    ]
    legacy_posts = [
        (
            f"{index:024x}",
            text,
            topic,
            _random_legacy_timestamp(rng, index, timestamp),
            rng.choice(LABELS),
        )
        for index, (text, _, topic, timestamp) in enumerate(_posts(rng, 200))
    ]
    tables = {
        "stored_posts": stored_posts,
        "story_posts": stored_posts[:300],
        "post_messages": messages,
        "outgoing_posts": [
            *_posts(rng, 200),
            *[(None, None, None, None)] * 2,
            (None, "Ann", "tech", 5.0),
        ],
        "legacy_posts": legacy_posts + legacy_posts[::7],
        "sentiment_lexicon": list(LEXICON.items()),
        "modifier_words": list(MODIFIERS.items()),
        "documents": list(
            enumerate(
                [
                    None,
                    "",
                    "x " * 20_000 + "not very good",
                    *(_random_text(rng) for _ in range(40)),
                ]
            )
        ),
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table to `folder`. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)
