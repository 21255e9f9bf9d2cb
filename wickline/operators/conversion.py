"""Daily conversion rates to a target currency, from direct quotes and cross rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.parsing import matches
from wickline.operators.returns import daily_closes
from wickline.support import files
from wickline.support.scratch import materialize, new_scratch_path
from wickline.support.skew import salted_join

RATES_SCHEMA = schemas.build_schema(
    dt=schemas.DATE,
    currency=schemas.STRING,
    hops=schemas.INT,
    via_inst_id=schemas.STRING,
    rate=schemas.DOUBLE,
)


def conversion_rates(
    candles: DataFrame, target: str = defaults.SETTLEMENT_CURRENCY
) -> DataFrame:
    """Compute each currency's daily rate along the shortest conversion path to ``target``.

    Ties are broken by the smallest instrument id. Prices are never inverted or forward-filled. One
    breadth-first search covers all dates, writing one level per hop until the frontier is empty.
    """
    spark = candles.sparkSession
    keys = ["dt", "currency"]
    currency_pair = F.split("inst_id", "-")
    markets = (
        daily_closes(candles.filter(matches("inst_id", "[^-]+-[^-]+")))
        .select(
            "dt",
            currency_pair[0].alias("currency"),
            currency_pair[1].alias("quote"),
            "inst_id",
            "close",
        )
        .filter(F.col("currency") != target)
    )
    # Most currencies are quoted directly in the target currency and need no path search.
    direct_rates = markets.filter(F.col("quote") == target).select(
        *keys, F.lit(1), "inst_id", "close"
    )
    direct_rates = materialize(direct_rates.toDF(*RATES_SCHEMA.names), "direct-rates")
    indirect_markets = markets.filter(F.col("quote") != target).join(
        direct_rates, keys, "left_anti"
    )
    indirect_markets = materialize(indirect_markets, "indirect-markets")
    quote_counts = indirect_markets.groupBy("dt", "quote").count()

    scratch_dir = new_scratch_path(spark, "conversion-levels")
    level_paths = []
    frontier = direct_rates
    visited = direct_rates.limit(0)
    while not frontier.isEmpty():
        quote_rates = frontier.select("dt", F.col("currency").alias("quote"), "rate")
        selected_route = F.min(
            F.struct("inst_id", (F.col("close") * F.col("rate")).alias("rate"))
        )
        level = (
            salted_join(
                indirect_markets, quote_rates, ["dt", "quote"], sizes=quote_counts
            )
            .groupBy(*keys)
            .agg(
                F.lit(len(level_paths) + 2),
                selected_route["inst_id"],
                selected_route["rate"],
            )
            .toDF(*RATES_SCHEMA.names)
            .join(visited, keys, "left_anti")
        )
        level_paths.append(files.join(scratch_dir, str(len(level_paths) + 2)))
        level.write.parquet(level_paths[-1])
        frontier = spark.read.schema(RATES_SCHEMA).parquet(level_paths[-1])
        visited = spark.read.schema(RATES_SCHEMA).parquet(*level_paths)
    return direct_rates.unionByName(visited)
