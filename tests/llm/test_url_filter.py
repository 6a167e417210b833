"""Test URL filtering and the Bloom filter cascade. All hosts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import queries
from tapewatch.llm.bloom_cascade import SHARD_KEYS, BloomCascade
from tapewatch.llm.frames import workspace
from tapewatch.llm.url_filter import BLOCKED_WORDS, RULE_SCHEMA, classify_urls
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df


def test_url_verdicts_match_brute_force(spark, corpus):
    pages = corpus.rows("pages", "page_id", "url")
    expected = (
        (page_id, *brute_force.classify_url(url, queries.URL_RULES, BLOCKED_WORDS))
        for page_id, url in pages
    )
    assert to_multiset(
        queries.url_filter_report(spark, corpus.path).drop("blocked_word").collect()
    ) == to_multiset(expected)


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(40_000, numPartitions=2).toDF("key")
    is_member = F.col("key") % 20 == 0
    cascade = BloomCascade.build(
        universe_df.filter(is_member), universe_df.union(universe_df), hashes=3
    )
    assert len(cascade.levels) > 3
    with workspace(spark):
        assert (
            universe_df.filter(
                cascade.levels[0].admits(F.col("key")) != is_member
            ).count()
            > 100
        )
        assert (
            universe_df.filter(cascade.contains(F.col("key")) != is_member).count() == 0
        )
    assert 8 * sum(level.n_words for level in cascade.levels) < 2 * 2000


@pytest.mark.parametrize(
    "shard_keys", [SHARD_KEYS, 40], ids=["one cascade", "three cascades"]
)
def test_overlapping_rules_match_brute_force(spark, capsys, shard_keys):
    rng = random.Random(1)

    def generate_host(max_depth):
        return ".".join(
            rng.choices(("a", "b", "ab", "spam"), k=rng.randint(1, max_depth))
        )

    def generate_path(max_length):
        return ("/" + "".join(rng.choices("xy/", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (rng.choice(("allow", "block")), "a." + generate_host(2), generate_path(4))
        for _ in range(80)
    ]
    urls = [f"http://{generate_host(4)}{generate_path(6)}" for _ in range(1500)]
    invalid_rules = [(None, "a", ""), ("block", None, ""), ("word", "a", "")]
    rules_df = create_df(
        spark, [*rules, *invalid_rules, ("block", "B.B", None)], RULE_SCHEMA
    )
    classified_df = classify_urls(
        create_df(spark, zip(urls), "url string"), rules_df, shard_keys=shard_keys
    )
    expected = (
        (
            url,
            *brute_force.classify_url(
                url, [*rules, ("block", "b.b", "")], BLOCKED_WORDS
            ),
        )
        for url in urls
    )
    assert to_multiset(classified_df.drop("blocked_word").collect()) == to_multiset(
        expected
    )
    classified_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_millions_of_rules_produce_small_plan_without_join_or_shuffle(spark, capsys):
    rules_df = spark.range(0, 4_200_000, 2).selectExpr(
        "'block'", "concat('site', id, '.example')", "'/'"
    )
    pages_df = spark.range(0, 5_000_000, 97).selectExpr(
        "id", "concat('https://www.site', id, '.example/a') as url"
    )
    classified_df = classify_urls(pages_df, rules_df.toDF("verdict", "host", "path"))
    expected = {
        page_id: page_id % 2 == 0 and page_id < 4_200_000
        for page_id in range(0, 5_000_000, 97)
    }
    assert (
        dict(classified_df.select("id", F.col("verdict") == "block").collect())
        == expected
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan and len(plan) < 50_000


def test_allows_urls_when_rules_and_blocked_words_are_empty(spark):
    classified_df = classify_urls(
        create_df(spark, [("http://spam.net/",)], "url string"),
        create_df(spark, [], RULE_SCHEMA),
        (),
    )
    assert classified_df.first()[1:] == ("spam.net", "/", None, "allow", None)
