"""Detect personal data (PII) with regexes, then bootstrap context patterns to find further identifiers.

Validated regex matches for e-mail addresses, IP addresses, card numbers and phone numbers serve as seeds. The words
around each identifier-like token form context *patterns*; patterns and tokens make up a bipartite graph. A pattern's
confidence is computed from the trust scores of its tokens, and vice versa. A few iterations find identifiers that the
format regexes miss, such as a mistyped card number after "card no" or a key after "token =".
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from buysignal.llm.frames import (
    column,
    materialize,
    unique_column_name,
    text_digest,
    workspace,
)
from buysignal.sources.tables import create_local_df

BASE_KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and lookbehinds are only optimizations: they skip match attempts that cannot succeed.
_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Six or more characters including at least one digit, starting and ending with a letter or digit.
_IDENTIFIER = (
    r"(?<![\w.@/+-])(?=[A-Za-z_.@/+-]*+[0-9])[A-Za-z0-9][\w.@/+-]{4,}[A-Za-z0-9]"
)
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_CONTEXT_TOKEN = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_\"'`]"
_BETWEEN_TOKENS = r"[\s\"'`]*+"
_CANDIDATE = "candidate"

# Left contexts that indicate a credential. They start the bootstrap where no format regex provides seeds.
SECRET_CUES = {
    f"{word} {sign}": "secret"
    for word in ("api_key", "apikey", "password", "secret", "token")
    for sign in "=:"
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping context patterns.

    A pattern's confidence for a kind is the total trust of its distinct tokens divided by (token count + ``doubt``).
    This smoothing means a pattern needs several seeds. Only patterns that reach ``min_confidence`` are used for
    extraction. ``cues`` are left contexts of one or two lowercase tokens that start with full confidence.
    """

    steps: int = 3
    min_confidence: float = 0.7
    doubt: float = 3.0
    cues: Mapping[str, str] = field(default_factory=lambda: SECRET_CUES)


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    seeds: DataFrame | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end`` and ``learned``, sorted by start and then by kind.

    Offsets are in code points and end-exclusive. Spans that are not ``learned`` are the leftmost non-overlapping
    matches of each format that pass validation; different kinds may overlap. Learned spans never overlap other spans.
    They are tokens of six or more characters including a digit, so letters-only passwords are not detected.
    ``seeds`` optionally supplies additional known identifiers as rows of ``value`` and ``kind``.

    Null or empty text has no spans. Only the text column is used, so identical texts get identical spans and
    duplicates add no evidence. If kinds tie for a token, the alphabetically last one is chosen.
    """
    spark = docs.sparkSession
    text_expr = column(text).cast("string")
    with workspace(spark) as keep:
        mentions = materialize(
            _drop_overlapping_candidates(
                _extract_mentions(docs.select(text_expr.alias("text")))
            )
        )
        base_mentions = mentions.filter(col("kind") != _CANDIDATE)
        all_seeds = base_mentions.select("value", "kind")
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
        trusted_values = _bootstrap(_build_pattern_graph(mentions), all_seeds, config)
        detected = (
            mentions.filter(col("kind") == _CANDIDATE)
            .drop("kind")
            .join(trusted_values, "value")
        )
        spans = base_mentions.withColumn("learned", lit(False)).unionByName(
            detected.drop("trust").withColumn("learned", lit(True))
        )
        kind_rank = array_position(lit(list(BASE_KINDS)), col("kind"))
        sorted_spans = sort_array(
            collect_list(struct("start", kind_rank, "kind", "end", "learned"))
        )
        span_array = transform(
            sorted_spans,
            lambda s: struct(
                *(s[n].alias(n) for n in ("kind", "start", "end", "learned"))
            ),
        )
        spans_per_text = keep(spans.groupBy("digest").agg(span_array.alias("spans")))

    digest_col = unique_column_name(docs, "digest")
    detected = unique_column_name(docs, "found")
    joined = docs.withColumn(digest_col, text_digest(text_expr)).join(
        spans_per_text.toDF(digest_col, detected), digest_col, "left"
    )
    return joined.withColumn("spans", coalesce(detected, array())).drop(
        digest_col, detected
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in angle brackets. Overlapping spans are merged; null text stays null."""

    def replace_spans(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def append_span(acc: Column, span: Column) -> Column:
            segment = concat(
                slice_text(acc["end"], span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )
            redacted = when(
                span["start"] >= acc["end"], concat(acc["text"], segment)
            ).otherwise(acc["text"])
            return struct(
                redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
            )

        initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
        return aggregate(
            spans,
            initial,
            append_span,
            lambda acc: concat(acc["text"], slice_text(acc["end"], size(chars))),
        )

    return when(
        size(spans) > 0, transform(array(split(text, "")), replace_spans)[0]
    ).otherwise(text)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid format matches and identifier-like tokens with offsets and context, once per distinct text.

    Spark's functions do not return match offsets, so they are computed as a running sum of match and gap lengths.
    """
    text = col("text")
    has_digit = col("has_digit")
    prefilters = {"email": text.contains("@"), "phone": has_digit & text.contains("+")}

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all(text, lit(pattern), 0),
                lambda value, index: struct(
                    lit(kind).alias("kind"),
                    index.alias("number"),
                    value.alias("value"),
                    (length(gaps[index]) + length(value)).alias("advance"),
                    reverse(_first_tokens(reverse(gaps[index]), 2)).alias("before"),
                    _first_tokens(gaps[index + 1], 1).alias("after"),
                ),
            )

        def build_if_matched(gaps: Column) -> Column:
            return when(size(gaps) > 1, build_structs(gaps))

        return when(
            prefilters.get(kind, has_digit),
            transform(array(split(text, pattern)), build_if_matched)[0],
        )

    match_arrays = [
        extract_matches(kind, pattern)
        for kind, pattern in (_FORMATS | {_CANDIDATE: _IDENTIFIER}).items()
    ]
    contains_digit = reduce(
        Column.__or__, (text.contains(digit) for digit in "0123456789")
    )
    matches = (
        texts.withColumn("has_digit", contains_digit)
        .filter(has_digit | prefilters["email"])
        .select(
            text_digest(text).alias("digest"),
            flatten(array_compact(array(*match_arrays))).alias("matches"),
        )
        .select("digest", inline_outer("matches"))
        .dropna(subset="kind")
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("digest", "kind").orderBy("number")
    )
    with_offsets = matches.withColumn("end", end_offset).withColumn(
        "start", col("end") - length("value")
    )
    return with_offsets.filter(_is_valid(col("kind"), col("value"))).drop(
        "number", "advance"
    )


def _first_tokens(text: Column, n_tokens: int) -> Column:
    """Return the prefix of the text containing up to ``n_tokens`` whole tokens, regardless of length or spacing."""
    return regexp_extract(
        text, rf"\A(?:{_BETWEEN_TOKENS}(?:{_CONTEXT_TOKEN})){{0,{n_tokens}}}", 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")

    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (1 + index % 2)
        return when(term > 9, term - 9).otherwise(term)

    passes_luhn = (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )
    return (
        when(kind == "ip", value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"))
        .when(
            kind == "card",
            when(length(digits).between(12, 19), passes_luhn).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidate tokens that overlap a valid format match, since the match takes precedence."""
    is_base = col("kind") != _CANDIDATE
    text_window = Window.partitionBy("digest")
    max_base_end = F.max(when(is_base, col("end"))).over(text_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (max_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )
    return (
        mentions.withColumn("stays", is_base | ~overlaps_base)
        .filter("stays")
        .drop("stays")
    )


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return distinct (``pattern``, ``value``) edges for three contexts: one left token, two, and one on each side."""

    def tokenize(context_col: str) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(context_col), "[0-9]", "0"), lit(_CONTEXT_TOKEN), 0
        )

    second_prev_token, prev_token = (
        try_element_at("left", lit(index)) for index in (-2, -1)
    )
    patterns = array(
        prev_token,
        concat(second_prev_token, lit(" "), prev_token),
        concat(prev_token, lit(" <> "), get("right", 0)),
    )
    contexts = mentions.select(
        "value", tokenize("before").alias("left"), tokenize("after").alias("right")
    )
    return materialize(
        contexts.select(
            explode(array_compact(patterns)).alias("pattern"), "value"
        ).distinct()
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each seed or learned ``value`` with its ``kind`` and ``trust``. Seeds have trust 1 and keep their kind."""
    seeds = materialize(
        seeds.groupBy("value")
        .agg(F.max("kind").alias("kind"))
        .withColumn("trust", lit(1.0))
    )
    cues = [(pattern, kind, 1.0) for pattern, kind in config.cues.items()]
    cues = create_local_df(
        graph.sparkSession, "pattern string, kind string, confidence double", cues
    )
    pattern_counts = materialize(graph.groupBy("pattern").count())
    unlabelled_edges = materialize(graph.join(seeds, "value", "left_anti"))
    # Decimal sums are exact, which keeps results deterministic for patterns right at the confidence threshold.
    total_trust = (
        F.sum(col("trust").cast("decimal(7,6)")).cast("double").alias("support")
    )
    confidence = (col("support") / (col("count") + config.doubt)).alias("confidence")
    best_match = F.max(struct("confidence", "kind")).alias("best")
    trusted_values, previous_state = seeds, (0, None)
    for _ in range(config.steps):
        support = (
            graph.join(trusted_values, "value")
            .groupBy("pattern", "kind")
            .agg(total_trust)
        )
        scored_patterns = support.join(pattern_counts, "pattern").select(
            "pattern", "kind", confidence
        )
        accepted_patterns = materialize(
            scored_patterns.filter(col("confidence") >= config.min_confidence).union(
                cues
            )
        )
        extracted = (
            unlabelled_edges.join(accepted_patterns, "pattern")
            .groupBy("value")
            .agg(best_match)
        )
        learned_values = materialize(
            extracted.select(
                "value", "best.kind", col("best.confidence").alias("trust")
            )
        )
        trusted_values = seeds.union(learned_values)
        state = learned_values.agg(count("*"), total_trust).first()
        if state == previous_state:
            break
        previous_state = state
    return trusted_values
