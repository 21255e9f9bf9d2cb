import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from wickline.llm import decontamination, queries


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - ngram_size + 1, 1)) if words else ():
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split(text), set(), set()
        for size in {*map(len, item_ids_by_ngram)}:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(matched_positions), sorted_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def benchmark(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    long_text = generate_text(1, 40)
    words = long_text.split(" ")
    items = [
        (2, long_text),
        (2, long_text),
        (10, " ".join(words[5:25])),
        (3, "Sole"),
        (4, "two, words"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no id at all"),
        (7, "la " * 20),
        (8, "ÄB cd ef gh"),
    ]
    texts = [
        f"{generate_text(2, 30)} {long_text} {generate_text(3, 30)}",
        " ".join(words[:12]),
        "--".join(words[27:]).replace("k", "K"),
        " ".join(words[:7] + ["gap"] + words[7:19]),
        " ".join(reversed(words)),
        f"sole {generate_text(4, 19)}",
        f"sole {generate_text(4, 20)}",
        "words two words no id at all",
        "la " * 12,
        "la " * 50,
        "äb cd ef gh Äb cd ef gh",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = decontamination.find_contamination(
        create_documents_df(spark, rows),
        benchmark(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(rows, items))


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 15)
    rows = [
        (1, item),
        (1, generate_text(2, 30)),
        (2, f"{item} {generate_text(3, 400)}"),
        (3, None),
    ]
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, rows), benchmark(spark, [(1, item)])
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows[1:]
    )


def test_empty_tables(spark):
    rows, empty_rows = [(1, "a b c")], []
    find_contamination = decontamination.find_contamination
    assert (
        find_contamination(
            create_documents_df(spark, empty_rows), benchmark(spark, rows)
        ).collect()
        == []
    )
    assert sort_rows(
        find_contamination(
            create_documents_df(spark, rows), benchmark(spark, empty_rows)
        ).collect()
    ) == [(1, 3, 0, [], False)]


def test_contamination_query_matches_brute_force(spark, small_dir):
    rows = read_rows(spark, small_dir)
    items = read_rows(spark, small_dir, "benchmark")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_matched, ids, is_contaminated in brute_force(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_contamination(spark, small_dir).collect()
    ) == sort_rows(expected)
