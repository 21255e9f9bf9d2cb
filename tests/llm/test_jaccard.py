import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from wickline.llm import jaccard, queries
from wickline.support.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING


def brute_force(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{i} for i in range(len(rows))]
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[m][0] for m in component if rows[m][0] is not None]
        for component in components
    ]
    return sort_rows(
        (rows[i][0], len(shingle_sets[i]), min(member_ids[i], default=None))
        for i in range(len(rows))
    )


def make_near_duplicate_rows():
    """Build near-duplicates above and below the threshold, a transitive chain and boilerplate."""
    texts = [
        replace_random_words(generate_text(seed % 4, 150), seed, seed % 6)
        for seed in range(120)
    ]
    chain_words = generate_text(10, 400).split(" ")
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 12)]
    texts += [
        f"{generate_text(11, 70)} {generate_text(100 + seed, seed)}"
        for seed in range(40)
    ]
    return list(
        enumerate([*texts, "One two", "oNE\ttwo ", "one two three", "Ä b", "ä b"])
    )


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(4, 0.85, 8), (2, 0.6, 3)]
)
def test_components_match_brute_force(spark, width, threshold, fragments):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, rows), width, threshold, fragments
    )
    assert sort_rows(components_df.collect()) == brute_force(rows, width, threshold)


def test_splitting_skewed_groups_preserves_results(spark, configure):
    configure({GROUP_ROWS_SETTING: 10, BROADCAST_ROWS_SETTING: 5})
    rows = make_near_duplicate_rows()[:60] + [
        (500 + n, generate_text(0, 150)) for n in range(30)
    ]
    components_df = jaccard.jaccard_components(create_documents_df(spark, rows))
    assert sort_rows(components_df.collect()) == brute_force(rows, 5, 0.8)


def test_shared_boilerplate_generates_no_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard, "_candidates", lambda *_: pytest.fail("a list was opened")
    )
    rows = [
        (n, f"{generate_text(0, 880)} {generate_text(n, 120)}") for n in range(1, 200)
    ]
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, rows), width=4, threshold=0.85
    )
    assert components_df.filter("component_id = doc_id").count() == len(rows)


def test_two_level_aggregation_preserves_frequency_order(spark, configure):
    docs = create_documents_df(spark, make_near_duplicate_rows())
    single_level_order = jaccard._build_frequency_order(docs, 4, 8)
    configure({"spark.sql.shuffle.partitions": 600})
    assert (
        jaccard._build_frequency_order(docs, 4, 8).cell_ranks.value
        == single_level_order.cell_ranks.value
    ).all()


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, rows), width=1, threshold=0.85
    )
    assert sort_rows(components_df.collect()) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (7, text),
        (9, replace_random_words(text, 1, 1)),
        (3, None),
        (4, None),
        (5, generate_text(2, 9)),
    ]
    deduplicated_rows = jaccard.drop_near_duplicates(
        create_documents_df(spark, rows)
    ).collect()
    assert sort_rows(deduplicated_rows) == sort_rows(
        (*rows[i], *CONFLICTING_COLUMNS) for i in (0, 3, 4, 5)
    )


def test_empty_input(spark):
    assert jaccard.jaccard_components(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, tiny_dir):
    components_df = queries.near_duplicate_components(spark, tiny_dir)
    assert sort_rows(components_df.collect()) == brute_force(
        read_rows(spark, tiny_dir), 4, 0.85
    )
