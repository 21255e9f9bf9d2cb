"""Efficient rolling variances and covariances over large windows.

Spark recomputes a sliding frame for every row. To reduce that cost, the frame is a short block, and
the moments of preceding blocks are fetched with ``lag`` and pooled. Unlike differences of running
sums, pooling loses no precision after a very large value, and constant input gives exactly zero.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# Smaller blocks do not justify the cost of an extra window pass, and more blocks would make the
# generated code too large for the JVM to compile.
_MIN_BLOCK_ROWS = 12
_MAX_BLOCKS = 5


def with_rolling_covariances(
    df: DataFrame, window: WindowSpec, n_rows: int, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a population covariance over the last ``n_rows`` rows for each named pair of columns.

    A column paired with itself gives its variance. Input columns must not contain nulls. The
    result is null until the window is full.
    """
    max_blocks = min(_MAX_BLOCKS, n_rows // _MIN_BLOCK_ROWS)
    n_blocks = max(
        (count for count in range(2, max_blocks + 1) if n_rows % count == 0), default=1
    )
    block_rows = n_rows // n_blocks
    frame = window.rowsBetween(1 - block_rows, 0)
    is_full = F.row_number().over(window) >= block_rows
    block_covs = {
        name: (F.var_pop(a) if a == b else F.covar_pop(a, b)).over(frame)
        for name, (a, b) in pairs.items()
    }
    if n_blocks == 1:
        return df.withColumns(
            {name: F.when(is_full, value) for name, value in block_covs.items()}
        )

    columns = dict.fromkeys(column for pair in pairs.values() for column in pair)
    block_means = {f"mean_{column}": F.avg(column).over(frame) for column in columns}
    moments = F.struct(
        *(value.alias(name) for name, value in (block_covs | block_means).items())
    )
    block_columns = [f"_block_{offset}" for offset in range(n_blocks)]
    lagged = {
        name: F.lag(block_columns[0], offset * block_rows).over(window)
        for offset, name in enumerate(block_columns[1:], 1)
    }
    # Centre block means on the latest block's mean, so that equal means cancel exactly.
    mean_deltas = {
        column: [
            F.col(f"{name}.mean_{column}") - F.col(f"_block_0.mean_{column}")
            for name in lagged
        ]
        for column in columns
    }

    def mean(terms: Iterable[Column]) -> Column:
        return reduce(add, terms) * (1 / n_blocks)

    def pool_covariance(name: str, a: str, b: str) -> Column:
        mean_product = mean(x * y for x, y in zip(mean_deltas[a], mean_deltas[b]))
        between_block_cov = mean_product - mean(mean_deltas[a]) * mean(mean_deltas[b])
        return (
            mean(F.col(f"{block}.{name}") for block in block_columns)
            + between_block_cov
        )

    return (
        df.withColumn(block_columns[0], F.when(is_full, moments))
        .withColumns(lagged)
        .withColumns(
            {name: pool_covariance(name, a, b) for name, (a, b) in pairs.items()}
        )
        .drop(*block_columns)
    )
