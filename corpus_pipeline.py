"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. Null and empty texts, duplicate rows and
empty tables are handled as documented by the operators in ``wickline.llm``. ``data_dir`` contains
the ``documents``, ``labels`` and ``benchmark`` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import (
    corpus,
    decontamination,
    jaccard,
    packing,
    quality,
    queries,
    repeats,
    tokens,
)
from wickline.session import build_session
from wickline.support.scratch import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier and drop low-quality documents. Without labels, keep all rows."""
    corpus.use_small_batches(spark)
    model = quality.fit_quality(docs, queries.read_labels(spark, data_dir, "quality"))
    return quality.drop_low_quality(docs, model, queries.DECISION_THRESHOLD)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    corpus.use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and recompute ``n_chars`` if the column exists.

    Documents with no remaining text are dropped.
    """
    corpus.use_small_batches(spark)
    stripped_df = repeats.strip_repeats(docs, length=200)
    if "n_chars" not in docs.columns:
        return stripped_df
    n_chars = F.length(corpus.text_or_empty()).cast(docs.schema["n_chars"].dataType)
    return stripped_df.withColumn("n_chars", n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a 2048-token sequence."""
    corpus.use_small_batches(spark)
    chunks_df = packing.chunk_documents(
        docs, tokens.tokenizer_path(queries.BYTE_LEVEL_TOKENIZER), end_id=0
    )
    return packing.pack_pieces(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, data_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.save(stage(spark, docs, data_dir))
        return workspace.keep(STAGES[-1][1](spark, docs, data_dir))


def main() -> None:
    """Run the pipeline under ``spark-submit`` and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
