"""Clustering of chronic patients by their current drug regimen."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.models.cohort import build_drug_vectorizer
from visitflow.operators.joins import lookup_join
from visitflow.operators.keyed import get_latest_per_key
from visitflow.periods import ANALYSIS_DAY, Period
from visitflow.plans.baskets import (
    collect_basket_drugs,
    drug_lines,
    filter_cohort_visits,
)
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize, new_temp_path


def patient_regimen_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    segments: int = 8,
    today: date = ANALYSIS_DAY,
    seed: int = 0,
) -> DataFrame:
    """Assign each chronic patient to a segment based on the drugs of their latest cohort visit.

    ``distance`` is the squared distance from the patient's binary drug vector to the centroid.
    Segment sizes and centroids are saved to ``target``. Patients with the same drugs are clustered
    as one weighted point, so the cost of k-means scales only with the number of distinct regimens.
    """
    tables = open_tables(spark, source)
    baskets = collect_basket_drugs(
        filter_cohort_visits(drug_lines(tables, Period(last=today)), tables)
    )
    patients = materialize(
        get_latest_per_key(baskets, ["hn"], ["vstdate", "vn"]).select("hn", "drugs")
    )
    regimens = _cluster_regimens(
        patients.groupBy("drugs").count(), tables, segments, seed
    )

    profiles = StoredTable(spark, target or new_temp_path(spark, "regimen_segments"))
    profiles.replace(_build_segment_profiles(regimens))

    # For a binary vector x and centroid m, |x - m|^2 = |m|^2 + sum(1 - 2 * m[i] for drug i in x).
    squared_distance = F.aggregate(
        "drugs",
        F.col("squared_length"),
        lambda acc, drug: acc + 1 - 2 * F.col("mean")[drug],
    )
    assignments = lookup_join(regimens, profiles.read(), ["segment"]).select(
        "drugs",
        F.size("drugs").alias("drug_count"),
        "segment",
        F.greatest(squared_distance, F.lit(0.0)).alias("distance"),
    )
    return lookup_join(patients, assignments, ["drugs"]).drop("drugs")


def _cluster_regimens(
    regimens: DataFrame, tables: Tables, segments: int, seed: int
) -> DataFrame:
    """Assign each distinct regimen a ``segment`` using k-means weighted by patient ``count``."""
    points = build_drug_vectorizer(tables).transform(
        materialize(regimens.orderBy("drugs"))
    )
    if points.isEmpty():
        return regimens.withColumn("segment", F.lit(0))
    model = KMeans(
        k=segments, seed=seed, weightCol="count", predictionCol="segment"
    ).fit(points)
    return materialize(model.transform(points).drop("features"))


def _build_segment_profiles(regimens: DataFrame) -> DataFrame:
    """Return each segment's size and centroid (``mean``: the share of patients on each drug)."""
    segment_sizes = regimens.groupBy("segment").agg(F.sum("count").alias("patients"))
    patients_per_drug = (
        regimens.select("segment", F.explode("drugs").alias("icode"), "count")
        .groupBy("segment", "icode")
        .agg(F.sum("count").alias("takers"))
    )
    share = F.col("takers") / F.col("patients")
    shares = F.sort_array(F.collect_list(F.struct("icode", share)))
    return (
        patients_per_drug.join(segment_sizes, "segment")
        .groupBy("segment", "patients")
        .agg(
            F.map_from_entries(shares).alias("mean"),
            F.sum(share * share).alias("squared_length"),
        )
    )
