"""URL filtering by allow/block rules and blocked host words, using a Bloom filter cascade.

Each URL is expanded into the lookup keys of all rules that could match it. The keys of all pages form the
cascade's universe, so classification is exact and runs as a projection, without shuffling any pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.arrays import bind_once
from tapewatch.llm.bloom_cascade import SHARD_KEYS, filter_keys_by_membership
from tapewatch.llm.frames import lower_ascii, unique_column_name, with_struct_fields

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def _extract_url_part(group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(F.col("url").cast("string"), "://([^/?#]*)([^?#]*)", group),
        F.lit(""),
    )


def _key(kind: Column, host: Column, path: Column) -> Column:
    return F.struct(kind.alias("kind"), host.alias("host"), path.alias("path"))


def _word_key(word: Column) -> Column:
    return _key(F.lit("word"), word, F.lit(""))


def _candidate_lookup_keys(
    host: Column, path: Column, max_labels: int, path_lengths: Sequence[int]
) -> Column:
    """Build all rule and word keys that could match a URL, limited to the host depths and path lengths in the rules."""
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    prefix_lengths = F.filter(
        F.lit(list(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )

    def build_rule_keys(verdict: str) -> Column:
        def build_domain_keys(domain: Column) -> Column:
            return F.transform(
                prefix_lengths,
                lambda length: _key(F.lit(verdict), domain, F.left(path, length)),
            )

        return F.flatten(F.transform(domains, build_domain_keys))

    return F.concat(
        *map(build_rule_keys, VERDICTS),
        F.transform(F.split(host, "[^a-z]+"), _word_key)
    )


def _build_verdict_struct(host: Column, path: Column, matched_keys: Column) -> Column:
    def build_precedence_key(key: Column) -> Column:
        rule = F.concat(key["host"], key["path"])
        return F.struct(
            F.length(rule),
            F.length(key["host"]),
            key["kind"].alias("verdict"),
            rule.alias("rule"),
        )

    best_match = F.array_max(
        F.transform(
            F.filter(matched_keys, lambda key: key["kind"] != "word"),
            build_precedence_key,
        )
    )
    word = F.array_min(
        F.filter(matched_keys, lambda key: key["kind"] == "word")["host"]
    )
    verdict = F.coalesce(
        best_match["verdict"], F.when(word.isNotNull(), "block"), F.lit("allow")
    )
    fields = {
        "host": host,
        "path": path,
        "rule": best_match["rule"],
        "verdict": verdict,
        "blocked_word": word,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Classify each ``url``, adding or replacing ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_word``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``. If no rule
    matches, hosts containing a blocked word are blocked and all others are allowed. Rule lists of any size are
    sharded into cascades of ``shard_keys`` keys each; the shard size does not affect the result.

    A null URL, or one without ``://``, has an empty host and path. A rule with a null path matches every path,
    and one with a null host or an unknown verdict is ignored. Duplicate rules count once, duplicate pages are
    each classified, and either DataFrame may be empty. Very long URLs are not truncated and produce no more rule
    keys than short ones. ``pages`` is evaluated more than once, so it must be deterministic.
    """
    rule_host = lower_ascii(F.col("host"))
    rule_path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & F.col("host").isNotNull()
    )
    max_labels, path_lengths = valid_rules.agg(
        F.max(F.size(F.split("host", r"\."))),
        F.sort_array(F.collect_set(F.length(rule_path))),
    ).first()
    words = pages.sparkSession.range(1).select(
        F.explode(F.lit(list(blocked_words)).cast("array<string>"))
    )
    filter_keys = valid_rules.select(
        _key(F.col("verdict"), rule_host, rule_path).alias("key")
    )
    filter_keys = filter_keys.union(words.select(_word_key(F.col("col"))))

    host = lower_ascii(_extract_url_part(1))
    path = _extract_url_part(2)
    candidate_keys = bind_once(
        F.array(host, path),
        lambda parts: _candidate_lookup_keys(
            parts[0], parts[1], max_labels or 1, path_lengths
        ),
    )
    keys_col = unique_column_name(pages, "listed_keys")
    pages_with_matches = filter_keys_by_membership(
        pages.withColumn(keys_col, candidate_keys), keys_col, filter_keys, shard_keys
    )
    return with_struct_fields(
        pages_with_matches, _build_verdict_struct(host, path, F.col(keys_col))
    ).drop(keys_col)
