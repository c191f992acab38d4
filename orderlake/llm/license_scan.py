"""License detection with prioritized pattern rules, run in the JVM without a shuffle.

The rules are an array literal, so the query plan stays small regardless of their number. Each
text's words are intersected with the rule keywords once, and a rule's pattern is evaluated only if
its keyword is present.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import bind, array_literal, match_end_offsets, prefix_scan
from orderlake.llm.documents import doc_id, sanitized_text
from orderlake.llm.license_rules import RULES, Rule

# List separators individually so Java's regex engine uses a lookup table; ranges are far slower.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"
_RULE_TYPE = """struct<label string, keyword string, pattern string, priority int, confidence double,
    base boolean>"""
_DETECTION_TYPE = """struct<start bigint, end bigint, label string, priority int, confidence double,
    base boolean>"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per input row, with the licenses named or quoted anywhere in its text.

    Words are runs of digits, ASCII letters in either case, and non-ASCII characters; ``n_words`` is
    the word count. ``detections`` lists the matches left after overlap resolution, with zero-based
    word offsets ``start`` (inclusive) and ``end`` (exclusive). A match nested in another is
    suppressed, such as "general public license" in "lesser general public license". For identical
    or partially overlapping spans, the higher priority wins. On a tie, identical spans keep the
    first label in sort order, and partially overlapping matches are both kept.

    Base rule matches are also reported without suppression: ``n_base`` is their count,
    ``first_word`` and ``last_word`` are their minimum and maximum start offsets, and
    ``base_labels`` lists their labels. ``labels`` combines the base and detection labels, sorted
    and comma-separated, and ``score`` is the highest detection confidence. A text that is null,
    empty or names no license has empty labels, null positions and a score of 0. Document IDs are
    passed through unchanged.
    """
    lowercase_text = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    scan = bind(
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _find_matches(words, rules).alias("matches"),
        ),
    )
    resolved = docs.select(doc_id(), scan.alias("scan")).select(
        "doc_id",
        "scan.n_words",
        F.filter("scan.matches", lambda match: match["base"]).alias("base"),
        bind(_drop_nested_matches(F.col("scan.matches")), _resolve_overlaps).alias(
            "detections"
        ),
    )
    detections = F.transform(
        "detections", lambda match: match.dropFields("priority", "base")
    )
    return resolved.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_labels(F.col("base.label")).alias("base_labels"),
        _join_labels(F.concat("base.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
        detections.alias("detections"),
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that pass the keyword prefilter."""
    whole_word_rules = [
        asdict(rule) | {"pattern": f" (?:{rule.pattern})(?![^ ])"} for rule in rules
    ]
    keywords = array_literal(sorted({rule.keyword for rule in rules}), "string")

    def match_candidate_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            array_literal(whole_word_rules, _RULE_TYPE),
            lambda rule: F.array_contains(found_keywords, rule["keyword"]),
        )
        matches = bind(
            F.concat_ws(" ", F.lit(""), words),
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(rule, text)
                )
            ),
        )
        return F.when(F.size(found_keywords) > 0, matches).otherwise(
            array_literal([], _DETECTION_TYPE)
        )

    return bind(F.array_intersect(words, keywords), match_candidate_rules)


def _find_rule_matches(rule: Column, text: Column) -> Column:
    """Return a rule's matches in normalized ``text``, which has one space before each word."""

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def build_detection(match: Column, end: Column) -> Column:
        rule_fields = (
            rule[name] for name in ("label", "priority", "confidence", "base")
        )
        return F.struct(end - count_words(match), end, *rule_fields).cast(
            _DETECTION_TYPE
        )

    def locate_matches(matches: Column) -> Column:
        return bind(
            F.split(text, rule["pattern"]),
            lambda gaps: F.zip_with(
                matches, match_end_offsets(gaps, matches, count_words), build_detection
            ),
        )

    return bind(
        F.regexp_extract_all(text, rule["pattern"], 0),
        lambda matches: F.when(F.size(matches) > 0, locate_matches(matches)).otherwise(
            array_literal([], _DETECTION_TYPE)
        ),
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop matches that are contained in another match.

    Sorts by start offset, then by descending length and priority, and keeps each match that ends
    after all preceding ones.
    """
    with_sort_keys = F.transform(
        matches,
        lambda match: F.struct(
            match["start"], -match["end"], -match["priority"], match.alias("match")
        ),
    )

    def drop_contained(sorted_matches: Column) -> Column:
        return bind(
            F.array_prepend(prefix_scan(sorted_matches["end"], F.greatest), 0),
            lambda prev_max_ends: F.filter(
                sorted_matches, lambda match, idx: match["end"] > prev_max_ends[idx]
            ),
        )

    return bind(F.sort_array(with_sort_keys)["match"], drop_contained)


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches that overlap a higher-priority match. Expects sorted, non-nested matches."""

    def has_top_priority(match: Column, idx: Column) -> Column:
        # Start and end offsets are unique, so fewer than n_words matches can overlap on each side.
        n_words = (match["end"] - match["start"]).cast("int")
        neighbors = F.slice(
            matches, F.greatest(idx - n_words, F.lit(0)) + 1, 2 * n_words + 1
        )
        return ~F.exists(
            neighbors,
            lambda other: (other["priority"] > match["priority"])
            & (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )

    return F.filter(matches, has_top_priority)


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
