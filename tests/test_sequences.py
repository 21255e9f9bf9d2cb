"""Test window operations on hot keys against plain Python reference implementations."""

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows
from wickline import schemas
from wickline.operators import sequences
from wickline.operators.components import connected_components
from wickline.support import skew
from wickline.support.scratch import materialize, get_scratch_dir

SCHEMA = schemas.build_schema(key=schemas.STRING, at=schemas.LONG)


@pytest.fixture
def rows() -> list[tuple]:
    """Return shuffled rows with two hot keys (one null), a few regular keys and many duplicates."""
    records = (
        [("hot", at) for at in range(150)] + [("hot", 70)] * 90 + [("hot", 71)] * 3
    )
    records += [(None, at) for at in range(40)] + [
        (key, at) for key in "abc" for at in (1, 2, 2)
    ]
    random.Random(1).shuffle(records)
    return records


def frame(spark, rows):
    return samples.create_df(
        spark, (dict(zip(SCHEMA.names, row)) for row in rows), SCHEMA
    )


def group_sorted_by_key(rows) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [
        (key, [at for _, at in group])
        for key, group in itertools.groupby(sorted_rows, lambda row: row[0])
    ]


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("limit", [4, 30, 1000])
def test_trailing_sums_match_unsplit_window(spark, configure, rows, limit, distinct):
    """With a limit of 4 the lookback of 9 rows spans several blocks."""
    configure({skew.GROUP_ROWS_SETTING: limit})

    def add_trailing_sum(df, window):
        return df.withColumn("total", F.sum("at").over(window.rowsBetween(-9, 0)))

    result = sequences.apply_trailing_window(
        frame(spark, rows), ["key"], ["at"], 9, add_trailing_sum, distinct=distinct
    )
    expected = [
        (key, at, sum(values[max(i - 9, 0) : i + 1]))
        for key, values in group_sorted_by_key(set(rows) if distinct else rows)
        for i, at in enumerate(values)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("limit", [7, 1000])
def test_row_numbers_are_consecutive(spark, configure, rows, limit):
    configure({skew.GROUP_ROWS_SETTING: limit})
    expected = [
        (key, at, row_number, len(values))
        for key, values in group_sorted_by_key(set(rows))
        for row_number, at in enumerate(values, 1)
    ]
    assert_same_rows(
        sequences.with_row_numbers(frame(spark, rows), ["key"], ["at"]), expected
    )


def test_hot_key_is_split_across_window_partitions(spark, configure, rows):
    configure({skew.GROUP_ROWS_SETTING: 30})

    def add_window_size(df, window):
        unbounded_window = window.rowsBetween(-(2**63), 2**63)
        return df.withColumn("together", F.count("*").over(unbounded_window))

    result = sequences.apply_trailing_window(
        frame(spark, rows), ["key"], ["at"], 1, add_window_size
    )
    assert result.agg(F.max("together")).first()[0] <= 45


def test_repeat_rows_restores_deduplicated_rows(spark, rows):
    deduped_df = skew.deduplicate_with_counts(frame(spark, rows), "copies")
    assert_same_rows(skew.repeat_rows(deduped_df, "copies", chunk_rows=7), rows)


def test_connected_components_handles_long_shuffled_chain_and_cycle(spark):
    chain = random.Random(3).sample(range(100), 40)
    edges = [*zip(chain, chain[1:]), (200, 201), (201, 202), (202, 200)]
    schema = schemas.build_schema(node=schemas.LONG, root=schemas.LONG)
    edges_df = samples.create_df(
        spark, ({"node": max(edge), "root": min(edge)} for edge in edges), schema
    )
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(201, 200), (202, 200)]
    assert_same_rows(connected_components(edges_df), expected)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
