"""Separate texts that only share boilerplate from near-duplicate candidates.

A passage shared by a third of the corpus puts millions of unrelated texts into one bucket. Pairwise
comparison can be avoided: a text can only reach the similarity threshold if at least that fraction
of its shingles occurs in another text, and counting shingles takes linear time.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import Batches, Columns, map_batches, iter_text_slices
from orderlake.llm.minhash import SimilarityConfig, hash_shingles

_SHINGLE_SCHEMA = "node bigint, size bigint, shingle bigint"


def find_isolated_nodes(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that cannot have a near duplicate, given one ``text`` per unique ``node``."""

    def explode_distinct_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            shingle_sets = [
                np.unique(row)
                for row in hash_shingles(batch["text"], config.shingle_words)
            ]
            sizes = np.array([len(row) for row in shingle_sets])
            yield {
                "node": batch["node"].to_numpy().repeat(sizes),
                "size": sizes.repeat(sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }

    unshared_counts_df = (
        map_batches(
            df.select("node", "text"), explode_distinct_shingles, _SHINGLE_SCHEMA
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(F.col("texts") == 1)
        .groupBy("node", "size")
        .count()
    )
    similarity_upper_bound = (F.col("size") - F.col("count")) / F.col("size")
    return unshared_counts_df.filter(similarity_upper_bound < config.threshold).select(
        "node"
    )
