"""URL allowlist and blocklist matching, using an equi-join that scales to lists of any size.

A rule is a host and a path prefix. Each URL is expanded into the candidate *expressions* that could
equal a rule: a host suffix followed by a path prefix. Candidates are joined to the rules on a
prefix of their SHA-256 digest, and matches are verified against the full digest.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import bind, array_literal, create_literal_df
from orderlake.operators.skew import salted_join
from orderlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_RULE_PATH = 4096
_MAX_RULE_LABELS = 127


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping such as ``{"example.org/ads/": "block"}``."""
    rows = [{"rule": rule, "verdict": verdict} for rule, verdict in verdicts.items()]
    return create_literal_df(spark, rows, "rule string, verdict string")


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to the next ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``. A ``rule`` matches its host and all subdomains if the path starts with the rule's path.
    The longest rule wins, with ties broken by host length; a rule listed with both verdicts blocks.

    If no rule matches the URL as written, ``rule`` is null and the canonical URL is tried: user
    info, port and trailing dots are stripped, and an empty path becomes ``/``. A match is reported
    as ``canonical_rule``; otherwise the verdict is ``default``. Rules with a null field are ignored.
    """
    rules_by_prefix = materialize(_group_rules_by_prefix(rules, prefix_bytes))
    label_counts, path_lengths = _collect_rule_lengths(rules_by_prefix)

    def extract_url_part(group: int) -> Column:
        extracted = F.regexp_extract(
            F.col("url").cast("string"), _HOST_AND_PATH_PATTERN, group
        )
        return F.coalesce(extracted, F.lit(""))

    host, path = F.col("host"), F.col("path")
    canonical_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"(?<!\.)\.*+(:\d*+)?\z", ""
    )
    canonical_path = F.when(path == "", "/").otherwise(path)
    as_written = _hash_url_expressions(
        host, path, label_counts, path_lengths, as_written=True
    )
    canonical = _hash_url_expressions(
        canonical_host, canonical_path, label_counts, path_lengths, as_written=False
    )
    is_canonical = (canonical_host == host) & (canonical_path == path)
    expressions = F.when(is_canonical, as_written).otherwise(
        F.concat(as_written, canonical)
    )

    # Deduplicate per input partition, so no task has to re-expand more duplicates than it read.
    dedup_keys = ["page_id", "host", "path", "partition"]
    page_columns = [*dedup_keys, "count"]
    candidates = (
        pages.select(
            F.col("page_id").cast("bigint").alias("page_id"),
            F.translate(extract_url_part(1), _UPPER, _UPPER.lower()).alias("host"),
            extract_url_part(2).alias("path"),
            F.spark_partition_id().alias("partition"),
        )
        .groupBy(*dedup_keys)
        .count()
        .select(*page_columns, F.inline_outer(expressions))
        .withColumn("prefix", _prefix(F.col("digest"), prefix_bytes))
    )
    matched_rule = F.get(
        F.filter("rules", lambda rule: rule["digest"] == F.col("digest")), 0
    )
    hit = F.when(
        matched_rule.isNotNull(), F.struct("as_written", matched_rule.alias("entry"))
    )
    joined = salted_join(candidates, rules_by_prefix, ["prefix"], "left")
    best_matches = joined.groupBy(*page_columns).agg(F.max(hit).alias("hit"))
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("hit.as_written"), F.col("hit.entry.rule")).alias("rule"),
        F.coalesce("hit.entry.verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("hit.as_written"), F.col("hit.entry.rule")).alias(
            "canonical_rule"
        ),
    )


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group ``rules`` by digest ``prefix`` as structs; the maximum struct takes precedence."""
    raw_host = F.substring_index("rule", "/", 1)
    parsed_rules = rules.dropna(subset=["rule", "verdict"]).select(
        F.translate(raw_host, _UPPER, _UPPER.lower()).alias("host"),
        F.substr("rule", F.length(raw_host) + 1).alias("path"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(F.raise_error(f"a verdict must be '{ALLOW}' or '{BLOCK}'"))
        .alias("verdict"),
    )
    rule = F.concat("host", "path")
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"),
        _digest(rule).alias("digest"),
    )
    prefix = _prefix(_digest(rule), prefix_bytes).alias("prefix")
    return parsed_rules.groupBy(prefix).agg(F.collect_set(entry).alias("rules"))


def _collect_rule_lengths(rules_by_prefix: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the rules' distinct host label counts and path lengths. Only these can match."""
    entries = rules_by_prefix.select(F.inline("rules"))
    label_count = F.least("labels", F.lit(_MAX_RULE_LABELS + 1))
    path_length = F.least(
        F.col("length") - F.col("host_length"), F.lit(_MAX_RULE_PATH + 1)
    )
    counts, lengths = entries.agg(
        F.collect_set(label_count), F.collect_set(path_length)
    ).first()
    if _MAX_RULE_LABELS + 1 in counts or _MAX_RULE_PATH + 1 in lengths:
        raise ValueError(
            f"a rule is over {_MAX_RULE_LABELS} labels or {_MAX_RULE_PATH} characters"
        )
    return counts, lengths


def _hash_url_expressions(
    host: Column,
    path: Column,
    label_counts: Sequence[int],
    path_lengths: Sequence[int],
    as_written: bool,
) -> Column:
    """Compute the ``digest`` of every combination of host suffix and path prefix."""
    suffixes = F.transform(
        array_literal(label_counts, "int"),
        lambda label_count: F.call_function(
            "substring_index", host, F.lit("."), -label_count
        ),
    )
    valid_lengths = F.filter(
        array_literal(path_lengths, "int"), lambda n: n <= F.length(path)
    )

    def hash_candidate(suffix: Column, length: Column) -> Column:
        digest = _digest(F.concat(suffix, F.left(path, length)))
        return F.struct(F.lit(as_written).alias("as_written"), digest.alias("digest"))

    def hash_combinations(lengths: Column) -> Column:
        return F.transform(
            F.array_distinct(suffixes),
            lambda suffix: F.transform(
                lengths, lambda length: hash_candidate(suffix, length)
            ),
        )

    return F.flatten(bind(valid_lengths, hash_combinations))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _prefix(digest: Column, num_bytes: int) -> Column:
    return F.substring(digest, 1, num_bytes)
