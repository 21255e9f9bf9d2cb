"""Benchmark decontamination using a prefix-filtered set join and only Spark SQL functions.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A
document containing the window must contain all of them, so the prefix filter needs only the rarest
shingle. Documents are joined on that prefix, candidates are pruned by length and position, and the
remaining candidates are verified against the window shingle by shingle.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import corpus
from wickline.support.scratch import Workspace
from wickline.support.skew import salted_join

MAX_BROADCAST_BYTES = 32 << 20
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    shingle: int = 3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per document.

    ``benchmark`` has ``item_id`` and ``text``. Words are sequences of digits, lowercased ASCII
    letters and non-ASCII characters. An item's windows are its n-grams of ``window`` words, or the
    entire item if it is shorter. ``n_hit`` counts the document's words covered by a matching window.
    A document is contaminated if ``n_hit`` is nonzero and at least ``percent`` percent of its words.
    ``item_ids`` lists the distinct IDs of the matched items as sorted strings.

    Null and empty texts in either input have no words. Items with a null ID count toward ``n_hit``
    but are omitted from ``item_ids``. ``shingle`` and ``max_broadcast_bytes`` affect only the query
    plan, not the result.
    """
    rows = corpus.add_row_keys(docs)
    return _build_contamination_report(
        rows, benchmark, window, percent, shingle, max_broadcast_bytes
    ).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    shingle: int = 3,
) -> DataFrame:
    """Remove the documents that ``find_contamination`` flags as contaminated."""
    rows = corpus.add_row_keys(docs)
    report = _build_contamination_report(
        rows, benchmark, window, percent, shingle, MAX_BROADCAST_BYTES
    )
    return corpus.exclude_keys(rows, report.filter("contaminated"))


def _build_contamination_report(
    rows: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    shingle: int,
    max_bytes: int,
) -> DataFrame:
    if window < 1 or shingle < 1:
        raise ValueError("window and shingle must be positive")

    def join_lookup(
        left: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Broadcast-join a benchmark lookup table, or use a salted join if it is too large."""
        lookup = workspace.save(lookup)
        n_bytes = (
            lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
        if n_bytes <= max_bytes:
            return left.join(F.broadcast(lookup), join_key, how)
        return salted_join(left, lookup, [join_key], how)

    with Workspace(rows.sparkSession, "contamination") as workspace:
        item_windows = workspace.save(_item_windows(benchmark, window))
        windows = workspace.save(
            _add_shingles(item_windows.select("window").distinct(), shingle)
        )
        min_shingles = dict(
            windows.groupBy("width").agg(F.min(F.size("shingles"))).collect()
        )

        # Scan the corpus once, keeping benchmark shingle matches and each document's first row.
        benchmark_shingles = windows.select(
            F.explode("shingles").alias("shingle")
        ).distinct()
        doc_shingles = join_lookup(
            _document_shingles(rows, sorted(min_shingles) or [shingle]),
            benchmark_shingles.withColumn("is_known", F.lit(True)),
            "shingle",
            "left",
        )
        doc_shingles = workspace.save(
            doc_shingles.filter(F.col("is_known") | F.col("is_first"))
        )
        hits = doc_shingles.filter("is_known")

        prefixes = _rarest_shingles(windows, hits.groupBy("shingle").count())
        candidates = join_lookup(
            _find_contiguous_hits(hits, min_shingles, window), prefixes, "shingle"
        )
        occurrences = workspace.save(_verify_candidates(candidates))

        last_word_index = F.col("start") + F.size(F.split("window", " ")) - 1
        hit_words = occurrences.select(
            "key", F.explode(F.sequence("start", last_word_index)).alias("word")
        )
        n_hit = hit_words.groupBy("key").agg(F.count_distinct("word").alias("n_hit"))
        items = join_lookup(
            occurrences.select("key", "window").distinct(), item_windows, "window"
        )
        items = items.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )

        report = doc_shingles.filter("is_first").join(
            n_hit.join(items, "key"), "key", "left"
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        return workspace.keep(
            report.select(
                "key",
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def _split_words(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowercased, _WORD_SEPARATOR_PATTERN), "")


def _ngram_at(words_col: str, start: Column, length: Column | int) -> Column:
    return F.concat_ws(" ", F.slice(words_col, start + 1, length))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with windows as space-separated words."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        _split_words(corpus.text_or_empty()).alias("words"),
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    windows = F.transform(starts, lambda start: _ngram_at("words", start, window))
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _add_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Add each window's ordered ``shingles`` and their ``width``, capped at its word count."""
    tokenized = windows.withColumn("words", F.split("window", " "))
    tokenized = tokenized.withColumn("width", F.least(F.size("words"), F.lit(shingle)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    shingles = F.transform(
        starts, lambda start: _ngram_at("words", start, F.col("width"))
    )
    return tokenized.select("window", "width", shingles.alias("shingles"))


def _document_shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per word position and shingle width.

    Every document yields at least one row. Shingles that extend past its end are empty strings.
    """
    tokenized = rows.select("key", "doc_id", _split_words(F.col("text")).alias("words"))
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
    width = F.lit(widths[0]) if len(widths) == 1 else F.explode(F.lit(widths))
    position = F.coalesce("place", F.lit(0))
    n_words = F.size("words")
    in_bounds = position + F.col("width") <= n_words
    return exploded.withColumn("width", width).select(
        "key",
        "doc_id",
        n_words.cast("long").alias("n_words"),
        "width",
        position.alias("place"),
        ((position == 0) & (F.col("width") == widths[0])).alias("is_first"),
        F.when(in_bounds, _ngram_at("words", position, F.col("width")))
        .otherwise("")
        .alias("shingle"),
    )


def _rarest_shingles(windows: DataFrame, shingle_counts: DataFrame) -> DataFrame:
    """Return each window's rarest ``shingle`` and its ``offset``.

    Windows with any shingle missing from the corpus are dropped.
    """
    exploded = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    with_counts = salted_join(exploded, shingle_counts, ["shingle"], "left").fillna(
        {"count": 0}
    )
    rarest = with_counts.groupBy("window").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("first")
    )
    prefixes = rarest.filter("first.count > 0").select(
        "window", "first.shingle", "first.offset"
    )
    return prefixes.join(windows.drop("width"), "window")


def _find_contiguous_hits(
    hits: DataFrame, min_shingles: dict[int, int], window: int
) -> DataFrame:
    """Return the hits in contiguous runs long enough to contain a window, with their context.

    ``context`` holds the run's shingles within ``window - 1`` positions of the hit, and ``index``
    is the hit's position in that array.
    """
    window_spec = Window.partitionBy("key", "width").orderBy("place")
    with_run_ids = hits.withColumn(
        "stretch", F.col("place") - F.row_number().over(window_spec)
    )
    runs = with_run_ids.groupBy("key", "width", "stretch").agg(
        F.min("place").alias("first"),
        F.sort_array(F.collect_list(F.struct("place", "shingle")))["shingle"].alias(
            "run"
        ),
    )
    min_lengths = F.lit(
        [
            min_shingles.get(width, 0)
            for width in range(max(min_shingles, default=0) + 1)
        ]
    )
    candidate_runs = runs.filter(F.size("run") >= F.get(min_lengths, F.col("width")))
    exploded = candidate_runs.select(
        "key", "first", "run", F.posexplode("run").alias("at", "shingle")
    )
    index = F.least(F.col("at"), F.lit(window - 1))
    return exploded.select(
        "key",
        "shingle",
        (F.col("first") + F.col("at")).alias("place"),
        index.alias("index"),
        F.slice("run", F.col("at") - index + 1, index + window).alias("context"),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the ``start`` of each candidate ``window`` that exactly matches its context slice."""
    start_index = F.col("index") - F.col("offset")
    n_shingles = F.size("shingles")
    in_bounds = (start_index >= 0) & (start_index + n_shingles <= F.size("context"))
    is_match = F.when(
        in_bounds, F.slice("context", start_index + 1, n_shingles) == F.col("shingles")
    )
    return candidates.filter(is_match).select(
        "key", "window", (F.col("place") - F.col("offset")).alias("start")
    )
