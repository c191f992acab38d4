"""Synthetic labelled findings to bootstrap training until manually reviewed findings are available.

Every value is generated from hashes of the row number. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import array_literal
from orderlake.llm.secret_features import DICTIONARY

# Text that precedes a candidate, grouped by context type.
_CONTEXT_PREFIXES = {
    "credential": [
        *(
            'token = "',
            "API_KEY=",
            'client_secret: "',
            '"access_token": "',
            "SECRET_KEY = '",
        ),
        *(
            "Authorization: Bearer ",
            "aws_secret_access_key = ",
            "x-api-key: ",
            "the token is ",
        ),
    ],
    "password": [
        'password = "',
        "DB_PASSWORD=",
        "pwd: ",
        '"passphrase": "',
        "postgres://admin:",
    ],
    "public": [
        *(
            "commit ",
            "sha256: ",
            'checksum = "',
            '"integrity": "',
            "request_id=",
            "ETag: ",
        ),
        *("md5 ", '"uuid": "', "auth service build ", "key fingerprint: "),
    ],
    "prose": [
        "as shown in ",
        "and then ",
        "see also ",
        "(",
        "",
        "value: ",
        "key points of ",
    ],
}
_CONTEXT_SUFFIXES = ['"\n', "\n", " and so on", '", ', ";\n", "'\n", ""]
_PATHS = {
    "sensitive": [
        ".env",
        "config/settings.py",
        "deploy/production.yaml",
        "credentials.ini",
    ],
    "harmless": [
        "package-lock.json",
        "tests/fixtures/user.py",
        "dist/app.min.js",
        "go.sum",
    ],
    "plain": ["", "web", "forum/thread", "src/client.py", "notes.txt", "README.md"],
}
_ISSUER_PREFIXES = ["ghp_", "glpat-", "hf_", "npm_", "sk_live_", "sk-", "xoxb-", "AIza"]
_PLACEHOLDERS = [
    *(
        "your_api_key_here",
        "<password>",
        "${SECRET_TOKEN}",
        "changeme",
        "YOUR-TOKEN-123456789",
    ),
    *(
        "xxxxxxxxxxxxxxxxxxxx",
        "{{vault_key}}",
        "os.environ[",
        "get_token()",
        "********",
        "$TOKEN",
    ),
    *(
        "example-key-0123456789",
        "[REDACTED]",
        "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx1234",
    ),
]
# Ordinary words that are not in DICTIONARY.
_PROSE_WORDS = """
    required forgotten undefined invalid expired Optional patience whatever nothing erforderlich
    obligatoire necesario something Therefore unknown missing
""".split()

_ANY_LEAD = tuple(_CONTEXT_PREFIXES)
_ANY_PATH = tuple(_PATHS)
_NAMED = ("credential", "password")
_UNNAMED = ("public", "prose")
# Each entry is (value kinds, context prefix kinds, path kinds, is_secret).
_CASES = [
    (("hex", "upper_hex", "base64", "alphanumeric", "uuid"), _NAMED, _ANY_PATH, True),
    (("issued", "access_key", "web_token", "private_key"), _ANY_LEAD, _ANY_PATH, True),
    (("base64", "alphanumeric"), ("prose",), ("sensitive", "plain"), True),
    (("chosen_password", "short_random"), _NAMED, ("sensitive", "plain"), True),
    (("hex", "upper_hex", "uuid"), _UNNAMED, _ANY_PATH, False),
    (("base64", "alphanumeric"), ("public",), _ANY_PATH, False),
    (("base64", "alphanumeric"), ("prose",), ("harmless",), False),
    (("chosen_password",), _NAMED, ("harmless",), False),
    (("camel_case", "joined_words", "number"), _ANY_LEAD, _ANY_PATH, False),
    (("placeholder", "word"), _NAMED, _ANY_PATH, False),
]


def generate_training_findings(spark: SparkSession, per_case: int = 24) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns."""
    cases = [
        {
            "kind": kind,
            "leads": _CONTEXT_PREFIXES[prefix_kind],
            "paths": _PATHS[path_kind],
            "is_secret": is_secret,
        }
        for value_kinds, prefix_kinds, path_kinds, is_secret in _CASES
        for kind in value_kinds
        for prefix_kind in prefix_kinds
        for path_kind in path_kinds
    ]
    case_type = "struct<kind string, leads array<string>, paths array<string>, is_secret boolean>"
    case = array_literal(cases, case_type)[(F.col("id") % len(cases)).cast("int")]
    values = [
        F.when(F.col("case.kind") == kind, value)
        for kind, value in _generate_values().items()
    ]
    return (
        spark.range(per_case * len(cases), numPartitions=1)
        .withColumn("case", case)
        .select(
            F.coalesce(*values).alias("value"),
            _random_choice(F.col("case.leads"), "lead").alias("before"),
            _random_choice(_CONTEXT_SUFFIXES, "tail").alias("after"),
            _random_choice(F.col("case.paths"), "path").alias("path"),
            "case.is_secret",
        )
    )


def _generate_values() -> dict[str, Column]:
    hex_digits = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.base64(F.unhex(F.left(hex_digits, F.lit(108))))
    alphanumeric = F.translate(base64, "+/", "")
    length = _random_choice([16, 20, 24, 32, 32, 40, 40, 64], "length").cast("int")
    words = [_random_choice(DICTIONARY, f"word {position}") for position in range(4)]
    number = _random_int(3000, "number").cast("string")
    uuid = F.regexp_replace(
        hex_digits, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    pem_template = "-----BEGIN PRIVATE KEY-----\n%s-----END PRIVATE KEY-----"
    joined_words = F.call_function(
        "concat_ws", _random_choice(list("-_/."), "separator"), *words, number
    )
    return {
        "hex": F.left(hex_digits, length),
        "upper_hex": F.upper(F.left(hex_digits, length)),
        "base64": F.left(base64, length),
        "alphanumeric": F.left(alphanumeric, length),
        "uuid": uuid,
        "issued": F.concat(
            _random_choice(_ISSUER_PREFIXES, "issuer"), F.left(alphanumeric, length + 4)
        ),
        "access_key": F.concat(F.lit("AKIA"), F.upper(F.left(alphanumeric, F.lit(16)))),
        "web_token": F.regexp_replace(alphanumeric, "^(.{17})(.{24})", "eyJ$1.eyJ$2."),
        "private_key": F.format_string(
            pem_template, F.repeat(F.concat(base64, F.lit("\n")), 4)
        ),
        "chosen_password": F.concat(
            _random_choice([*_PROSE_WORDS, "Summer", "admin"], "stem"),
            number,
            _random_choice(["", "!"], "mark"),
        ),
        "short_random": F.concat(
            F.left(alphanumeric, F.lit(9)), _random_choice(["", "!", "#7"], "mark")
        ),
        "camel_case": F.concat(
            words[0], *map(F.initcap, words[1:]), _random_choice(["", "2"], "mark")
        ),
        "joined_words": F.when(
            _random_int(3, "case") == 0, F.upper(joined_words)
        ).otherwise(joined_words),
        "number": F.left(
            F.translate(hex_digits, "abcdef", ""), 16 + _random_int(6, "digits")
        ),
        "placeholder": _random_choice(_PLACEHOLDERS, "placeholder"),
        "word": F.when(_random_int(3, "known") == 0, words[0]).otherwise(
            _random_choice(_PROSE_WORDS, "word")
        ),
    }


def _random_int(upper_bound: Column | int, salt: str) -> Column:
    return F.pmod(F.hash(F.lit(salt), "id"), F.lit(upper_bound))


def _random_choice(options: Sequence | Column, salt: str) -> Column:
    if not isinstance(options, Column):
        options = array_literal(options, "string")
    return options[_random_int(F.size(options), salt)]
