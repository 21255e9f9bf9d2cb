"""Detect and remove consecutively repeated word sequences, typical of looping generators and spam.

Detection uses the Lyndon arrays from ``lyndon`` over every word of every text, so it finds runs of
any period and compares words exactly. Texts are processed within their partition, with no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import corpus, lyndon, words

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"
_SLICE_BYTES = 1 << 17


def detect_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each document.

    Words are split on ASCII whitespace and indexed from 0. A run is a word sequence that cannot be
    extended without changing its smallest ``period``, with a ``length`` of at least ``min_words``
    words and ``min_repeats`` periods. Runs may overlap and are sorted by ``start``, then period.
    ``collapsed`` drops the words after the first period of each run and joins the rest with single
    spaces. A null or blank text has no runs and collapses to an empty string.
    """
    _validate_min_repeats(min_repeats)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches, _SLICE_BYTES):
            columns = _detect_runs_in_batch(
                batch["text"].to_pylist(), min_repeats, min_words
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = corpus.select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    schema = f"doc_id long, n_words long, runs array<{_RUN_SCHEMA}>, collapsed binary"
    return texts.mapInArrow(scan_batches, schema).withColumn(
        "collapsed", F.col("collapsed").cast("string")
    )


def strip_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Return the documents with each run found by ``detect_runs`` truncated to its first period.

    Each dropped word is removed with its leading whitespace, and all other bytes are kept, which
    preserves line layout. Null texts, texts without runs and all other columns are unchanged.
    """
    _validate_min_repeats(min_repeats)

    @F.arrow_udf("binary")
    def strip_batch(texts: pa.Array) -> pa.Array:
        stripped_texts = []
        for batch in corpus.slice_batches(
            [pa.record_batch({"text": texts})], _SLICE_BYTES
        ):
            batch_texts = batch["text"].to_pylist()
            runs = _detect_runs_in_batch(batch_texts, min_repeats, min_words)[
                "runs"
            ].to_pylist()
            stripped_texts += map(_collapse_runs, batch_texts, runs)
        return pa.array(stripped_texts, pa.binary())

    text = strip_batch(corpus.text_or_empty().cast("binary")).cast("string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), text))


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(_RUN_SCHEMA), pick_more_repeated)


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")


def _collapse_runs(text: bytes, runs: list[dict[str, int]]) -> bytes:
    if not runs:
        return text
    data = np.frombuffer(text, np.uint8)
    keep_mask = np.ones(len(text), bool)
    ends = words.find_words(words.NON_WHITESPACE[data], np.array([0])).ends
    for run in runs:
        prev_word_idx = run["start"] - 1
        keep_mask[
            ends[prev_word_idx + run["period"]] : ends[prev_word_idx + run["length"]]
        ] = False
    return data[keep_mask].tobytes()


def _detect_runs_in_batch(
    texts: list[bytes], min_repeats: int, min_words: int
) -> dict[str, pa.Array]:
    """Compute the ``n_words``, ``runs`` and ``collapsed`` columns for a batch of texts."""
    word_lists = pa.array(
        (text.split() for text in texts), pa.large_list(pa.large_binary())
    )
    offsets = word_lists.offsets.to_numpy()
    codes = word_lists.values.dictionary_encode().indices.to_numpy()
    symbols = np.insert(codes, offsets, -1 - np.arange(len(offsets)))
    text_starts = offsets + 1 + np.arange(len(offsets))
    starts, periods, lengths = lyndon.find_runs(symbols, min_repeats, min_words).T

    coverage_deltas = np.zeros(len(symbols), np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, starts + lengths, -1)
    keep_mask = memoryview(coverage_deltas.cumsum(dtype=np.int32) == 0)
    retained_words = (
        compress(text.split(), keep_mask[start:])
        for text, start in zip(texts, text_starts.tolist())
    )

    run_offsets = starts.searchsorted(text_starts).astype(np.int32)
    runs = pa.StructArray.from_arrays(
        [starts - np.repeat(text_starts[:-1], np.diff(run_offsets)), lengths, periods],
        ["start", "length", "period"],
    )
    return {
        "n_words": pa.array(np.diff(offsets)),
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "collapsed": pa.array(map(b" ".join, retained_words), pa.binary()),
    }
