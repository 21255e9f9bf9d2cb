"""Predefined queries over a directory of exported tables. Each takes ``(spark, data_dir)``.

The queries read ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Texts and
token ids are reported as digests, which is enough to compare two runs. Call the underlying
operators to get the full data.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import (
    decontamination,
    jaccard,
    licences,
    neighbours,
    packing,
    quality,
    repeats,
    token_store,
    tokens,
    toxicity,
    transducer,
    vector_codes,
    warc,
)
from wickline.support import files
from wickline.support.scratch import materialize, new_scratch_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported Parquet table by name."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(docs, width=4, threshold=0.85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _to_predictions(quality.score_quality(docs, model), held_out)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report removal statistics per document."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), length=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = transducer.count_tokens(docs, tokens.tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, comma-separated, and the best match."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))
    best_match = F.array_max(
        F.transform("matches", lambda m: F.struct(m["dice"], m["licence"]))
    )
    return scanned.select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("matches.licence")), ",").alias(
            "licences"
        ),
        best_match["licence"].alias("best_licence"),
        best_match["dice"].alias("best_dice"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, tokens.tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=0
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in benchmark 13-grams, and which items match."""
    report = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _to_predictions(toxicity.score_toxicity(docs, model), held_out)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids through a new store in the shared scratch directory."""
    store_path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, store_path, tokens.tokenizer_path(WORD_LEVEL_TOKENIZER), end_id=2
    )
    return (
        token_store.read_tokens(spark, store_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to four-byte codes and report the squared error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = vector_codes.fit_codebooks(
        vectors, n_parts=4, n_entries=256, rounds=4, scale=1024
    )
    encoded = materialize(vector_codes.encode_vectors(vectors, codebooks), "codes")
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return vector_codes.with_group_error(encoded, "label", "label_error").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each page through new WARC archives in the shared scratch directory."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, revisit_bytes=1000
    )
    recovered = warc.salvage_archives(
        spark, archive_dir, new_scratch_path(spark, "records"), payloads=False
    )
    return recovered.records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
