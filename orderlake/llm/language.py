"""Language identification: train a model on a bounded sample and apply it to each full text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import array_literal
from orderlake.llm.batches import Columns, map_text
from orderlake.llm.documents import doc_id, sanitized_text
from orderlake.llm.subword_model import SubwordModel

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_LANGUAGES = 2000
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 6000,
    sample_chars: int = 400,
    max_error: float = 0.1,
    seed: int = 0,
) -> SubwordModel | None:
    """Train a model to predict ``lang`` from ``text``.

    Returns None if no row has both a language label and a letter in its text.

    The training sample has at most ``sample_rows`` distinct texts, balanced across languages and
    selected by row hash. Each contributes an excerpt of at most ``sample_chars`` characters from a
    random offset. The product of the two bounds the data collected to the driver. ``max_error`` is
    the allowed error rate on short passages that are not rejected; it must leave room for label
    noise, such as quotes in other languages.
    """
    examples = labelled_docs.select(
        doc_id(), F.col("lang").cast("string"), sanitized_text()
    )
    lang_counts = dict(
        examples.groupBy("lang").count().dropna().take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it cannot name languages"
        )
    lang_count_map = F.map_from_arrays(
        array_literal(list(lang_counts), "string"),
        array_literal(list(lang_counts.values()), "bigint"),
    )

    # Approximate a random rank within each language: about one row falls in each unit interval.
    sample_rank = (
        F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64 + 0.5
    ) * lang_count_map[F.col("lang")]
    n_offsets = F.greatest(F.length("text") - sample_chars + 1, F.lit(1))
    excerpt_start = 1 + F.pmod(F.xxhash64(F.lit(seed), "text"), n_offsets)
    excerpt = F.substring("text", excerpt_start.cast("int"), sample_chars)
    sample = (
        examples.filter(sample_rank <= 2 * sample_rows / max(len(lang_counts), 1))
        .select(sample_rank.alias("turn"), "lang", excerpt.alias("text"))
        .filter(F.col("text").rlike(_LETTER))
        .groupBy("lang", "text")
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", "lang")
        .limit(sample_rows)
        .collect()
    )
    if not sample:
        return None
    languages, texts, _ = zip(*sample)
    return SubwordModel.train(pa.array(texts), list(languages), max_error, seed)


def identify_languages(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``rejected`` for each row.

    Predictions use the full text and no other column. A text is rejected if its score is below the
    calibrated threshold, or if too few of its subwords were seen in training, as with an unknown
    script. It is still assigned the most likely language, with ties broken alphabetically. A text
    that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text
    when ``model`` is None.
    """
    predictions = docs.select(doc_id(), _predict_language(model).alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, preserving all columns."""
    return docs.filter(~_predict_language(model)["rejected"])


def _predict_language(model: SubwordModel | None) -> Column:
    if model is None:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(True)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )

    def predict(texts: pa.Array) -> Columns:
        probabilities, subword_coverage = model.predict(texts)
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predicted_labels = pa.array(model.labels).take(probabilities.argmax(axis=1))
        score = probabilities.max(axis=1) * has_letter.to_numpy(zero_copy_only=False)
        return {
            "lang_pred": pc.if_else(has_letter, predicted_labels, UNDETERMINED),
            "score": score,
            "rejected": (score < model.min_score)
            | (subword_coverage < model.min_familiarity),
        }

    return map_text(predict, _PREDICTION_SCHEMA)
