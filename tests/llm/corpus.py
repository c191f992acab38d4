"""Small test corpora and shared helpers. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.documents import WORD_PATTERN
from orderlake.llm.tokens import Vocabulary
from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "the and ing wh th ou ly er".split(),
    "de": "sch ein keit ü ß ung ber pf".split(),
    "ru": "ст ов ни ра ко ль ще ж".split(),
}
# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    key row score kept rejected size start length offset count block node weight target prediction
    scan hit rule verdict host class_id n_words sequence_id ids shard rank _slice _hash
""".split()


def prose(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def document(doc_id: int | None, text: str | None, **overrides: object) -> dict:
    row = {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
    return row | {"n_chars": None if text is None else len(text)} | overrides


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [document(*row) for row in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and ids."""
    duplicate = document(906, prose(906, 40))
    return [
        document(900, None),
        document(901, ""),
        document(902, " \t\r\n\x0b\x0c "),
        document(903, "12 + 34 = 46 !!"),
        document(904, prose(904, 60_000)),
        document(905, "x" * 30_000, lang=None, source=None),
        duplicate,
        duplicate,
        document(907, duplicate["text"], source=""),
        document(907, prose(907, 25)),
        document(None, prose(908, 30)),
        document(None, None, lang=None, source=None),
        document(
            -(2**62) - 1,
            "İ\u00a0naïve e\u0301 \U0001f600 語\u3000 \x00 ΟΔΟΣ.\n\n",
            lang=None,
        ),
    ]


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("theirs"))
    return make_df(spark, schema, rows).withColumns(extra_columns).repartition(3)


def stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the end token id."""
    encoding = _tokenizer(vocabulary.definition).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, vocabulary.end_id]


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_tokenizer = cache(Tokenizer.from_str)
