"""Detect and redact credentials entirely in the JVM, without a shuffle.

A high-recall regex finds candidates: long tokens, values assigned to names such as ``password``,
passwords in URLs and private keys. Most are digests, identifiers or placeholders, so a random
forest trained on labelled findings filters out the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import bind, array_literal, match_end_offsets
from orderlake.llm.documents import doc_id
from orderlake.llm.forest import Forest
from orderlake.llm.secret_features import CONTEXT_CHARS, CREDENTIAL_NAMES, features

REDACTED = "[REDACTED]"

_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?s:.{0,16384}?)-----END [A-Z ]{1,48}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
)
_URL_PASSWORD_PATTERN = r"://[^\s:/@]{1,64}+:[^\s/@]{3,256}+(?=@)"
_ASSIGNMENT_PATTERN = rf"""[=:](?<=(?i:{CREDENTIAL_NAMES})["']?[ \t]{{0,4}}.)[ \t]{{0,4}}+["']?+[^\s"',;]{{6,}}+"""
# A token of 16 or more characters that is not a plain word, plus any remaining JWT segments.
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=A[KS]IA|[\w+/-]*?(?:[0-9]|[a-z][A-Z]))"
    r"""[\w+/-]++(?:\.[\w-]{16,}+){0,2}(?:={1,2}+(?![\w"']))?"""
)
_CANDIDATE_PATTERN = "|".join(
    [
        _PRIVATE_KEY_PATTERN,
        _URL_PASSWORD_PATTERN,
        _ASSIGNMENT_PATTERN,
        _LONG_TOKEN_PATTERN,
    ]
)
# The part of a match that precedes the value, such as a URL username or an assignment operator.
_PREFIX_PATTERN = r"""^(?:://[^\s:/@]+:(?=.)|[=:][ \t]*["']?)"""
_FINDING_TYPE = "struct<start int, length int, score double>"


def train_secret_filter(
    findings: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> Forest:
    """Train a random forest to predict ``is_secret`` from labelled findings.

    Features come from each ``value``, the text ``before`` and ``after`` it, and its ``path``.
    At most ``max_examples`` findings are used. Rows without a value or a label are skipped, and
    other nulls are treated as empty strings. Both classes must be present.
    """
    labelled_df = findings.filter(
        F.col("is_secret").isNotNull() & (F.col("value") != "")
    )
    inputs = F.struct(
        *(_string_or_empty(name) for name in ("value", "before", "after", "path"))
    )
    feature_vector = bind(
        inputs, lambda row: features(row.value, row.before, row.after, row.path)
    )
    training_df = labelled_df.select(
        feature_vector.alias("features"), F.col("is_secret").alias("label")
    )
    return Forest.fit(training_df, max_examples, seed=seed)


def scan_secrets(
    docs: DataFrame, forest: Forest, path_column: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and redacted ``text`` per row.

    A secret is a candidate with a ``score`` of at least ``min_score``. Its zero-based ``start`` and
    its ``length`` are in characters of the original text; its value is not included in the output.
    Text is never truncated. Null text stays null and has no candidates, a null path is treated as
    empty, and ids are left unchanged.
    """
    scanned_df = docs.select(
        doc_id(), _scan(forest, path_column, min_score).alias("scan")
    )
    return scanned_df.select(
        "doc_id",
        "scan.n_candidates",
        F.size("scan.secrets").alias("n_secrets"),
        "scan.secrets",
        "scan.text",
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path_column: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Redact ``text`` as in :func:`scan_secrets`, preserving all rows and other columns."""
    return docs.withColumn("text", _scan(forest, path_column, min_score)["text"])


def _scan(forest: Forest, path_column: str, min_score: float) -> Column:
    text = F.col("text").cast("string")

    def build_result(n_candidates: Column, secrets: Column, redacted: Column) -> Column:
        fields = {"n_candidates": n_candidates, "secrets": secrets, "text": redacted}
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def score_and_redact(matches: Column, gaps: Column) -> Column:
        def redact(findings: Column) -> Column:
            def render_match_and_gap(finding: Column, index: Column) -> Column:
                prefix = F.left(
                    matches[index], F.length(matches[index]) - finding["length"]
                )
                replacement = F.when(
                    finding["score"] >= min_score, F.concat(prefix, F.lit(REDACTED))
                )
                return F.concat(replacement.otherwise(matches[index]), gaps[index + 1])

            secrets = F.filter(findings, lambda finding: finding["score"] >= min_score)
            redacted = F.concat_ws(
                "", gaps[0], F.transform(findings, render_match_and_gap)
            )
            return build_result(F.size(findings), secrets, redacted)

        return bind(
            _score_matches(matches, gaps, forest, _string_or_empty(path_column)), redact
        )

    def process_matches(matches: Column) -> Column:
        no_match_result = build_result(F.lit(0), array_literal([], _FINDING_TYPE), text)
        match_result = bind(
            F.split(text, _CANDIDATE_PATTERN),
            lambda gaps: score_and_redact(matches, gaps),
        )
        return F.when(F.size(matches) > 0, match_result).otherwise(no_match_result)

    return bind(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), process_matches
    )


def _score_matches(
    matches: Column, gaps: Column, forest: Forest, path: Column
) -> Column:
    """Return the span and score of each matched value. ``gaps`` holds the text between matches."""

    def build_finding(end: Column, index: Column) -> Column:
        prefix = F.regexp_extract(matches[index], _PREFIX_PATTERN, 0)
        left_context = F.concat_ws("", F.get(matches, index - 1), gaps[index], prefix)
        candidate_struct = F.struct(
            F.substr(matches[index], F.length(prefix) + 1).alias("value"),
            F.right(left_context, F.lit(CONTEXT_CHARS)).alias("before"),
        )
        return bind(
            candidate_struct,
            lambda candidate: F.struct(
                end - F.length(candidate.value),
                F.length(candidate.value),
                forest.probability(
                    features(candidate.value, candidate.before, gaps[index + 1], path)
                ),
            ).cast(_FINDING_TYPE),
        )

    return F.transform(match_end_offsets(gaps, matches, F.length), build_finding)


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
