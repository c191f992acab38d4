"""Feature extraction for the secret scanner's random forest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

CREDENTIAL_NAMES = "pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?"

# The documented prefixes of widely used access keys, web tokens and private key files.
_ISSUER_PREFIXES = (
    "A[KS]IA|AIza|gh[opsru]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|sk-|SG\\.|xox[abprs]-"
    "|eyJ|-----BEGIN"
)
# Keywords that indicate a digest or identifier, and keywords that indicate a placeholder.
_NON_SECRET_NAMES = (
    "build|checksum|commit|digest|etag|fingerprint|guid|hash|id|integrity|md5|public|ref|rev"
    "|revision|serial|sha[0-9]*|trace|uuid|version"
)
_PLACEHOLDER_WORDS = "changeme|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
_SENSITIVE_PATHS = (
    r"\.env|\.ini|\.pem|\.properties|conf|credential|deploy|secret|settings"
)
_HARMLESS_PATHS = (
    r"\.lock|\.map|\.min\.|\.sum|\.svg|example|fixture|lock\.|mock|sample|test"
)
# Words that are common in identifiers, file names and prose.
DICTIONARY = """
    access account admin after all and api app application archive array auth backend base before
    buffer builder cache change check class client cloud code column common component config
    connection content context control core count create customer data date default delete design
    document domain element engine environment error event example export factory field file filter
    first folder for form from function get group handler header here home image import index info
    input insert internal item key language last layer library line link list load local login main
    manager message method model module name network new node not number object open option order
    output package page parser password path please private process product project property
    provider public query read record report request resource response result review secret server
    service session set source start state storage store stream string summer system table task
    template test text the this time token type update user util value version view window with
    worker write your
""".split()


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build an ``array<double>`` of features from a non-empty candidate, its context and its path."""
    length = F.length(value)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    unmatched_chars = F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", ""))
    left_context = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    feature_columns = [
        length,
        # Character transitions: random strings change class often; words and numbers rarely do.
        count_matches("[a-z](?=[A-Z])") / length,
        count_matches("[A-Z](?=[A-Z])") / length,
        count_matches("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])") / length,
        count_matches("[0-9](?=[0-9])") / length,
        count_matches("[A-Za-z0-9](?=[-_./])") / length,
        count_matches(r"(.)(?=\1)") / length,
        value.rlike("^[-0-9A-Fa-f]+$"),
        value.rlike(r"[(<\[{]|^[$%*]"),
        value.rlike(f"^(?:{_ISSUER_PREFIXES})"),
        # Dictionary coverage.
        1 - unmatched_chars / length,
        value.rlike(f"(?i){_PLACEHOLDER_WORDS}"),
        # File path features.
        path.rlike(f"(?i){_SENSITIVE_PATHS}"),
        path.rlike(f"(?i){_HARMLESS_PATHS}"),
        # Context keywords: the word immediately before the candidate gets its own features.
        left_context.rlike(f"(?:{CREDENTIAL_NAMES}|bearer|basic)(?: is)?[^a-z0-9]*$"),
        left_context.rlike(f"{CREDENTIAL_NAMES}|bearer"),
        left_context.rlike(r"(?:pass(?:word|wd|phrase)?|pwd)[^a-z0-9]*$|://[^:/ ]+:$"),
        left_context.rlike(f"(?<![a-z])(?:{_NON_SECRET_NAMES})[^a-z0-9]*$"),
        F.left(after, F.lit(CONTEXT_CHARS)).rlike(
            f"(?i)^.*(?:#|//).*(?:{_PLACEHOLDER_WORDS})"
        ),
    ]
    return F.array(*(column.cast("double") for column in feature_columns))
