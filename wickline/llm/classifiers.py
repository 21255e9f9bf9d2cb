"""Shared text classifier utilities: labelled sampling, a scoring UDF and the sigmoid function."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import corpus


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of ``text`` and ``label`` within the row and byte limits.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Rows with a null label or ID are ignored.
    Texts are deduplicated, and duplicates with conflicting labels are labelled 1.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    examples = (
        corpus.select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    return corpus.bounded_sample(examples, max_rows, max_bytes)


def score_column(score_texts: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score the ``text`` column with an Arrow UDF that calls ``score_texts`` on small batches."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = corpus.slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(score_texts(batch["text"]) for batch in batches)])
        )

    return score(F.make_valid_utf8(corpus.text_or_empty()))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
