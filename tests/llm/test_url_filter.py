import random
import re

import pytest
from pyspark.sql import functions as F

from postpulse.llm.bloom_cascade import MAX_BYTES, BloomCascade, CascadeTooLarge
from postpulse.llm.corpus import workspace
from postpulse.llm.queries import URL_RULES
from postpulse.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.llm.support import with_extra_columns
from tests.support import assert_rows, create_df, get_physical_plan, rows

PAGES_SCHEMA = "page_id LONG, url STRING"


def test_multi_level_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    with workspace(spark) as save:
        cascade = BloomCascade.of(universe.filter("id % 20 = 0"), universe, save)
        with pytest.raises(CascadeTooLarge):
            BloomCascade.of(
                universe.filter("id % 20 = 0"), universe, save, max_bytes=1_000
            )
    assert len(cascade.levels) >= 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 10_000
    assert universe.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 20 == 0)
    ).isEmpty()


def test_classify_urls_returns_expected_verdicts(spark):
    # Synthetic URLs.
    expected = {
        "https://A.Example.ORG/en/15?x=/es/": (
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/25#/en/1": ("example.org", "/en/25", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?q=/es/": ("example.org", "", None, "allow"),
        "http://example.com/de/?u=http://example.org/": (
            "example.com",
            "/de/",
            "com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://casino-win.example.com/fr/1": (
            "casino-win.example.com",
            "/fr/1",
            "com/fr/",
            "allow",
        ),
        "http://casino-win.example.com/en/1": (
            "casino-win.example.com",
            "/en/1",
            None,
            "block",
        ),
        "http://alphabets.example.net/": ("alphabets.example.net", "/", None, "allow"),
        "http://É.example.com/de/\n"
        + "x"
        * 100_000: ("É.example.com", "/de/\n" + "x" * 100_000, "com/de/", "block"),
        "http://"
        + "a." * 50_000
        + "org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
        "://": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = create_df(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA)
    classified = classify_urls(
        with_extra_columns(pages, "host", "keys", "rule"),
        create_df(spark, URL_RULES, RULE_SCHEMA),
    )
    assert classified.columns == [
        "page_id",
        "url",
        "a.b",
        "row",
        "count",
        "key",
        "keys",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows(
        classified.select("url", "host", "path", "rule", "verdict"),
        [(url, *row) for url, row in expected.items()] * 2,
    )
    assert not re.search("Join|Python|Arrow|Exchange", get_physical_plan(classified))


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 100])
def test_large_rule_set_matches_brute_force_regardless_of_cascade_size_limit(
    spark, max_bytes
):
    rng = random.Random(12)

    def random_host_and_path():
        return ".".join(rng.choices("abcdef", k=rng.randrange(1, 5))), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(5))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(400)
    ]
    url_parts = [random_host_and_path() for _ in range(3_000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((page_id, rule, verdict))
    pages = create_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES_SCHEMA,
    )
    classified = classify_urls(
        pages, create_df(spark, rules, RULE_SCHEMA), max_bytes=max_bytes
    )
    assert_rows(classified.select("page_id", "rule", "verdict"), expected)
    assert not re.search("Join|Python|Arrow|Exchange", get_physical_plan(classified))


def test_falls_back_to_host_blocklist_and_supports_long_rules(spark):
    # Synthetic URLs.
    long_host = "a." * 300 + "example"
    long_path = "/" + "p" * 5_000
    rules = create_df(
        spark,
        [("allow", "site3.example", "/open"), ("block", long_host, long_path)],
        RULE_SCHEMA,
    )
    hosts = spark.range(0, 30_000, 3).selectExpr(
        "concat('SITE', id, '.example') AS host"
    )
    expected = {
        f"http://www.site{n}.example": "allow" if n % 3 else "block"
        for n in range(2_000)
    }
    expected |= {
        "http://site3.example/open": "allow",
        "http://asite3.example/": "allow",
    }
    expected |= {
        f"http://{long_host}{long_path}/": "block",
        f"http://{long_host}{long_path[:-1]}": "allow",
    }
    classified = classify_urls(
        create_df(spark, enumerate(expected), PAGES_SCHEMA), rules, blocked_hosts=hosts
    )
    assert_rows(classified.select("url", "verdict"), expected.items())


def test_malformed_rules_and_empty_inputs(spark):
    pages = create_df(spark, [(1, "http://example.org/a")], PAGES_SCHEMA)
    rules_with_nulls = create_df(
        spark,
        [("block", "ORG", None), (None, "example.org", "/"), ("allow", None, "/a")],
        RULE_SCHEMA,
    )
    assert_rows(
        classify_urls(pages, rules_with_nulls).select("rule", "verdict"),
        [("org/", "block")],
    )
    assert_rows(
        classify_urls(pages, create_df(spark, [], RULE_SCHEMA), ()).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )
    assert (
        rows(classify_urls(create_df(spark, [], PAGES_SCHEMA), rules_with_nulls)) == []
    )
    with pytest.raises(ValueError, match="neither allows nor blocks"):
        classify_urls(pages, create_df(spark, [("deny", "org", "/")], RULE_SCHEMA))
