import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from wickline.llm import queries
from wickline.support.scratch import materialize

ITEM = generate_text(1, 20)
PASSAGE = generate_text(2, 60)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a single-item benchmark and labels that mark IDs 100 to 119 as low quality."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {"doc_id": range(100, 160), "quality": [0] * 20 + [1] * 40}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_stages_transform_documents_and_preserve_schema(spark, data_dir):
    # IDs 100 to 119 are synthetic low-quality documents.
    rows = [
        (n, "$$$ " * n if n < 120 else generate_text(n, n)) for n in range(100, 160)
    ]
    rows += [
        (1, generate_text(11, 200)),
        (2, replace_random_words(generate_text(11, 200), 1, 1)),
        (3, f"{generate_text(13, 90)} {ITEM}"),
    ]
    rows += [
        (4, f"{generate_text(14, 90)}. {PASSAGE}"),
        (5, f"{generate_text(15, 90)}; {PASSAGE}"),
    ]
    docs_df, dropped_ids = (
        create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir), "test")
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert dropped_ids == [set(range(100, 120)), {2}, set(), {3}]
    assert docs_df.filter("doc_id = 4").first() == (
        4,
        f"{generate_text(14, 90)}.",
        *CONFLICTING_COLUMNS,
        len(generate_text(14, 90)) + 1,
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {1, 4, 5, *range(120, 160)}


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, rows):
    docs_df = create_documents_df(spark, rows)
    outputs = [
        stage(spark, docs_df, data_dir).select("doc_id").collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    all_ids = {doc_id for doc_id, _ in rows}
    assert [{row.doc_id for row in output} for output in outputs[1::2]] == [
        all_ids,
        all_ids,
    ]
    assert {row.doc_id for row in outputs[4]} == all_ids
    assert [len(output) for output in outputs[:4]] == (
        [11, 10, 8, 11] if rows else [0] * 4
    )


def test_pipeline_packs_most_documents_and_excludes_low_quality(spark, tiny_dir):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, tiny_dir).select("doc_id").collect()
    }
    low_quality_ids = {
        row.doc_id
        for row in queries.read_labels(spark, tiny_dir, "quality")
        .filter("label = 0")
        .collect()
    }
    assert len(packed_ids) > 130 and not packed_ids & low_quality_ids
