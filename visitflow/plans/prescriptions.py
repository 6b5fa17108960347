"""Dispensing patterns: frequent drug combinations, common prescriptions and refill intervals."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions.signatures import format_drug_totals, format_drug_codes
from visitflow.periods import ALL_DATES, DEFAULT_LOOKBACK, Lookback
from visitflow.plans.baskets import (
    collect_basket_contents,
    collect_basket_drugs,
    drug_lines,
    filter_cohort_visits,
)
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize

_PERCENTILES = (10, 50, 90)
# Maximum number of partial sketches merged by the final task.
_SKETCH_FAN_IN = 64


def frequent_drug_sets(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction(1, 200),
    min_baskets: int = 5,
) -> DataFrame:
    """Find the drug combinations commonly dispensed together for hypertension and diabetes.

    An itemset of any size is returned if it meets both ``min_support`` (a fraction of the cohort's
    baskets) and ``min_baskets``. Parallel FP-growth avoids enumerating the subsets of each basket.
    """
    tables = open_tables(spark, source)
    cohort_lines = filter_cohort_visits(drug_lines(tables), tables)
    baskets = materialize(collect_basket_drugs(cohort_lines).select("drugs"))
    basket_count = baskets.count()
    min_count = max(math.ceil(basket_count * min_support), min_baskets)
    # FP-growth converts minSupport back to a count; subtract 0.5 to allow for floating-point error.
    fp_growth = FPGrowth(
        itemsCol="drugs",
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=max(
            baskets.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        ),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            format_drug_codes(F.sort_array("items")).alias("drug_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            F.try_divide("freq", F.lit(basket_count)).alias("support"),
        )
    )


def approx_common_baskets(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find the complete prescriptions common enough to be worth prepacking.

    Returns every prescription with a frequency of at least ``1 / one_in`` and none below half that
    threshold. The estimation error is also less than half the threshold. Counting with a fixed-size
    frequent-items sketch avoids shuffling the long tail of rare prescriptions.
    """
    # The sketch only overestimates, by at most 2.7 / max_items_tracked of the total basket count.
    max_items_tracked = 8 * one_in
    partial_sketches = (
        collect_basket_contents(drug_lines(open_tables(spark, source)))
        .select(
            format_drug_totals(F.col("contents")).alias("signature"),
            (F.spark_partition_id() % _SKETCH_FAN_IN).alias("share"),
        )
        .groupBy("share")
        .agg(
            F.expr(f"approx_top_k_accumulate(signature, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("signature").alias("baskets"),
        )
    )
    # Combining zero sketches fails, so group by a constant to return no rows for empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("baskets").alias("all_baskets"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    return (
        merged_sketch.select(top_items.alias("signature", "baskets"), "all_baskets")
        .filter(F.col("signature").isNotNull())
        .filter(F.col("baskets") * one_in >= F.col("all_baskets"))
    )


def approx_refill_gap_quantiles(
    spark: SparkSession, source: Source, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute refill gap percentiles per drug, to check whether the lookback window fits it.

    Gaps are whole days, so a per-drug histogram is exact and as compact as a quantile sketch.
    """
    previous_date = F.lag("vstdate").over(
        Window.partitionBy("hn", "icode").orderBy("vstdate")
    )
    histogram = (
        drug_lines(open_tables(spark, source), ALL_DATES)
        .select("hn", "icode", "vstdate")
        .distinct()
        .select("icode", F.datediff("vstdate", previous_date).alias("gap"))
        .dropna(subset="gap")
        .groupBy("icode", "gap")
        .count()
    )
    window = Window.partitionBy("icode")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("gap")),
            "gaps": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("so_far") * 100 >= F.col("gaps") * percent
        return F.min(F.when(meets_threshold, F.col("gap"))).alias(f"p{percent}")

    in_range = F.col("gap").between(lookback.min_gap, lookback.max_gap)
    return cumulative.groupBy("icode", "gaps").agg(
        F.sum(F.when(in_range, F.col("count")).otherwise(0)).alias("gaps_in_range"),
        *map(percentile, _PERCENTILES),
    )
