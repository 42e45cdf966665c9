"""URL filtering with allow and block rules, looked up through an inverted token index.

A list may contain hundreds of thousands of rules, too many to evaluate against every URL. Each rule is indexed by
its rarest literal token, the one that occurs in the fewest URLs. URLs are joined to the index on their tokens,
and regular expressions are evaluated only for the resulting candidate rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    ltrim,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from buysignal.llm.frames import (
    ascii_lower,
    column,
    is_small,
    materialize,
    shuffle_partitions,
    unique_column_name,
    workspace,
)
from buysignal.operators.joins import bloom_filter_by_keys, lookup_join

RULE_SCHEMA = "host string, path string, verdict string, priority int"

# Keywords that identify gambling, adult, advertising and spam sites when they match a whole host name token.
BLOCKED_HOST_KEYWORDS = "ads adserver bets betting casino escort gambling poker porn spam tracker viagra xxx".split()
BLOCKED_HOST_RULES = [
    (f"*^{keyword}^*", "", "block", 0) for keyword in BLOCKED_HOST_KEYWORDS
]

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# A rule token is guaranteed to occur in every matching URL only if no wildcard or unanchored end can extend it.
_DELIMITED_TOKEN_PATTERN = "(?<![a-z0-9*])[a-z0-9]++(?=[^*])"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Limits skew: a single token contributes at most about 1 / _SALT_BUCKETS_PER_TASK of a task's workload.
_SALT_BUCKETS_PER_TASK = 4


def filter_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``rule_priority`` and ``verdict`` to every page.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path follows it up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains, and its path is a prefix match.
    In both patterns, ``*`` matches any text and ``^`` matches an alphanumeric token boundary. A null host defaults
    to ``*``, a null path to the empty string and a null priority to 0. Rules with a null verdict are ignored.

    Matching rules are ranked by highest priority, then longest text, then ``block`` first, then lexicographically
    greatest text. ``rule`` is the top-ranked rule's host and path concatenated. If no rule matches, it is null and
    the verdict is ``default``. Duplicate pages and duplicate rules do not affect verdicts.
    """
    url_col = coalesce(column(url).cast("string"), lit(""))
    host, path = (
        regexp_extract(url_col, _URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    with workspace(pages.sparkSession) as persist_result:
        urls = materialize(parsed_pages.select("host", "path").distinct())
        candidates = _join_candidate_rules(
            urls, *_build_rule_index(_compile_rules(rules), urls)
        )
        matches = candidates.filter(
            regexp_like("host", "host_regex") & regexp_like("path", "path_regex")
        )
        rank = struct(
            "priority", length("rule"), col("verdict") == "block", "rule", "verdict"
        )
        best_matches = persist_result(
            matches.groupBy("host", "path").agg(F.max(rank).alias("winner"))
        )

    match_col_name = unique_column_name(parsed_pages, "winner")
    best_match = col(match_col_name)
    return (
        parsed_pages.join(
            best_matches.withColumnRenamed("winner", match_col_name),
            ["host", "path"],
            "left",
        )
        .select(*map(column, parsed_pages.columns), match_col_name)
        .withColumn("rule", best_match["rule"])
        .withColumn("rule_priority", best_match["priority"])
        .withColumn("verdict", coalesce(best_match["verdict"], lit(default)))
        .drop(match_col_name)
    )


def _explode_url_tokens(urls: DataFrame) -> DataFrame:
    """Explode each URL into one row per distinct token, plus an empty token for rules with no indexable token."""
    tokens = regexp_extract_all(
        ascii_lower(concat("host", "path")), lit(_TOKEN_PATTERN), 0
    )
    return urls.withColumn("token", explode(array_union(tokens, array(lit("")))))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into host and path regexes and extract its indexable tokens."""
    host = ascii_lower(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    # An unanchored search already skips any prefix and is much cheaper than a leading wildcard.
    anchor = when(host.startswith("*"), "").otherwise(r"(?<![^.])")
    tokens = regexp_extract_all(
        ascii_lower(concat(host, lit(" "), path)), lit(_DELIMITED_TOKEN_PATTERN), 0
    )
    return rules.filter(col("verdict").isNotNull()).select(
        concat(host, path).alias("rule"),
        "verdict",
        coalesce("priority", lit(0)).alias("priority"),
        concat(
            lit("(?s)"), anchor, _pattern_to_regex(ltrim(host, lit("*"))), lit(r"\z")
        ).alias("host_regex"),
        concat(lit(r"(?s)\A"), _pattern_to_regex(path)).alias("path_regex"),
        when(size(tokens) > 0, tokens).otherwise(array(lit(""))).alias("tokens"),
    )


def _pattern_to_regex(pattern: Column) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        regexp_replace(escaped, r"\*+", ".*"), lit("^"), lit(_TOKEN_BOUNDARY_PATTERN)
    )


def _build_rule_index(rules: DataFrame, urls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rules indexed by rarest token, and the URL ``count`` per token, covering at least the rule tokens.

    Rules with a token that occurs in no URL can never match and are dropped.
    """
    rule_tokens = materialize(
        rules.withColumn("token", explode("tokens")).drop("tokens")
    )
    frequencies = materialize(
        bloom_filter_by_keys(_explode_url_tokens(urls), rule_tokens, ["token"])
        .groupBy("token")
        .count()
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)).alias("count"), "token"))
    rule_columns = rule_tokens.drop("token").columns
    with_counts = lookup_join(rule_tokens, frequencies, ["token"], "urls").withColumn(
        "count", col("urls.count")
    )
    index = with_counts.groupBy(*rule_columns).agg(rarest_token.alias("rarest"))
    return (
        materialize(
            index.filter("rarest.count > 0").select(*rule_columns, "rarest.token")
        ),
        frequencies,
    )


def _join_candidate_rules(
    urls: DataFrame, index: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Join each URL to the rules indexed by its tokens.

    If the index is too large to broadcast, use a salted join: the URLs of a skewed token are spread across salt
    buckets and its rules are replicated to each. A token is skewed if its workload exceeds one bucket's share of
    the total, which bounds the number of skewed tokens.
    """
    if is_small(index):
        return _explode_url_tokens(urls).join(broadcast(index), "token")
    rule_counts = index.groupBy("token").agg(count("*").alias("rules"))
    pair_count = (col("count") * coalesce("rules", lit(1))).alias("work")
    workloads = materialize(
        bloom_filter_by_keys(frequencies, index, ["token"])
        .join(rule_counts, "token", "left")
        .select("token", pair_count)
    )
    num_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(urls.sparkSession)
    bucket_size = max(1, (workloads.agg(F.sum("work")).first()[0] or 0) / num_buckets)
    skewed_tokens = broadcast(
        workloads.select(
            "token", ceil(col("work") / bucket_size).alias("salts")
        ).filter("salts > 1")
    )
    num_salts = coalesce("salts", lit(1))
    url_tokens = bloom_filter_by_keys(_explode_url_tokens(urls), index, ["token"]).join(
        skewed_tokens, "token", "left"
    )
    url_tokens = url_tokens.withColumn(
        "salt", pmod(xxhash64("host", "path"), num_salts)
    ).drop("salts")
    salted_index = index.join(skewed_tokens, "token", "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return url_tokens.join(salted_index, ["token", "salt"])
