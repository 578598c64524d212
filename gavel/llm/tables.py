"""Size-limited sampling of labelled rows for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from gavel.llm.words import to_valid_utf8
from gavel.session import materialize_as_parquet


def limit_per_label(df: DataFrame, order_by: Column, limit: int) -> DataFrame:
    """Return the first ``limit`` rows for each ``label`` (0 and 1), ranked by ``order_by``."""
    negatives, positives = (
        df.filter(col("label") == label).orderBy(order_by).limit(limit)
        for label in (0, 1)
    )
    return negatives.union(positives)


def collect_training_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a deduplicated sample of untruncated texts and their labels from ``examples`` (text, label).

    Labels other than 0 and 1 are ignored. Each label gets up to half of ``max_rows`` and ``max_bytes``. Texts are
    sampled in hash order, so the result does not depend on partitioning or row order.
    """
    texts = examples.select(
        coalesce(to_valid_utf8(col("text")), lit("")).alias("text"), "label"
    )
    hashed = materialize_as_parquet(
        texts.selectExpr(
            "*", "xxhash64(text, label) AS draw", "octet_length(text) AS n_bytes"
        )
    )
    candidates = limit_per_label(
        hashed.drop("text").distinct(), col("draw"), max_rows // 2
    )
    remaining_bytes = [max_bytes // 2] * 2
    sampled_hashes = []
    for label, row_hash, n_bytes in sorted(candidates.collect()):
        if n_bytes <= remaining_bytes[int(label)]:
            remaining_bytes[int(label)] -= n_bytes
            sampled_hashes.append(row_hash)
    sample_keys = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    sample = (
        hashed.join(broadcast(sample_keys), "draw", "semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)
