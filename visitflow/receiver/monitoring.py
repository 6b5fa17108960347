"""Data quality checks for the receiver: request outcomes, reconciliation, gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.operators.series import expand_by_day, with_run_start
from visitflow.periods import REPORTED_PERIOD, Period
from visitflow.plans.visit_types import compute_daily_counts, filter_visits_by_period
from visitflow.receiver.validation import (
    RECORD_ORDER,
    is_accepted,
    validate_records,
    get_received_counts,
)
from visitflow.reports import COUNTED_CODES, REPORT_KEY, VISIT_TYPE
from visitflow.sources.tables import Source, Tables, open_tables
from visitflow.workspace import materialize

_SATURDAY = 5


def request_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the receiver's expected response to each logged visit-type request.

    No ordered replay of the log is needed: the first accepted record for a key counts as an
    insert, and later ones count as updates.
    """
    records = validate_records(open_tables(spark, source), VISIT_TYPE)
    validated = materialize(
        records.select(*RECORD_ORDER, *REPORT_KEY, "verdict", "request_rejected")
    )
    insert_counts = (
        validated.filter(is_accepted())
        .groupBy(*REPORT_KEY)
        .agg(F.min(F.struct(*RECORD_ORDER))["request_id"].alias("request_id"))
        .groupBy("request_id")
        .agg(F.count("*").alias("added"))
    )
    requests = validated.groupBy("request_id", "request_rejected").agg(
        F.max("record_no").alias("records"),
        F.count_if(is_accepted()).alias("processed"),
    )
    rejected = F.col("request_rejected")
    processed = F.col("processed")
    error_kind = F.when(F.col("records") == 0, "invalid_body").when(
        rejected, "missing_key"
    )
    return requests.join(insert_counts, "request_id", "left").select(
        "request_id",
        F.when(rejected, 400).otherwise(200).alias("status_code"),
        error_kind.alias("error_kind"),
        processed.alias("records_processed"),
        F.when(rejected, 0)
        .otherwise(F.col("records") - processed)
        .alias("records_skipped"),
        F.zeroifnull("added").alias("rows_added"),
        (processed - F.zeroifnull("added")).alias("rows_replaced"),
    )


def reconcile_received_counts(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Reconcile received counts against recomputed source counts to find records to resend.

    Each difference is the source count minus the received count, treating a missing side as 0.
    """
    finding = (
        F.when(F.col("received").isNull(), "not_received")
        .when(F.col("computed").isNull(), "not_in_source")
        .when(F.col("computed") == F.col("received"), "equal")
        .otherwise("differs")
    )
    differences = [
        (F.zeroifnull(f"computed.{name}") - F.zeroifnull(f"received.{name}")).alias(
            f"diff_{code}"
        )
        for code, name in zip(COUNTED_CODES, VISIT_TYPE.counts)
    ]
    return _join_computed_and_received(open_tables(spark, source), period).select(
        "hoscode",
        F.col("visit_date").cast("string"),
        finding.alias("finding"),
        *differences,
    )


def compute_corrections(tables: Tables, period: Period) -> DataFrame:
    """Return the minimal set of visit-type records needed to sync the receiver with the source.

    Unlike a regular run, this zeroes out received days that no longer have any source visits.
    Unregistered facilities are excluded because their records would be rejected again.
    """
    zero_counts = F.struct(
        *(F.lit(0).cast("bigint").alias(name) for name in VISIT_TYPE.counts)
    )
    return (
        _join_computed_and_received(tables, period)
        .join(tables.registry(), "hoscode", "left_semi")
        .withColumn("computed", F.coalesce("computed", zero_counts))
        .filter(~F.col("computed").eqNullSafe(F.col("received")))
        .select(*REPORT_KEY, "computed.*")
    )


def _join_computed_and_received(tables: Tables, period: Period) -> DataFrame:
    """Full outer join the ``computed`` and ``received`` counts on facility and day."""
    counts = F.struct(*VISIT_TYPE.counts)
    computed = compute_daily_counts(tables, period).select(
        *REPORT_KEY, counts.alias("computed")
    )
    received = _get_received_in_period(tables, period).select(
        *REPORT_KEY, counts.alias("received")
    )
    return computed.join(received, list(REPORT_KEY), "full")


def missing_report_days(
    spark: SparkSession, source: Source, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Find gaps of consecutive days with no received report for each registered facility.

    ``source_visits`` distinguishes a facility that failed to send from one with nothing to report.
    """
    tables = open_tables(spark, source)
    join_keys = list(REPORT_KEY)
    visits = filter_visits_by_period(tables["ovst"], period).select(
        tables.facility(), "visit_date"
    )
    missing_days = (
        expand_by_day(tables.registry().select("hoscode"), period, "visit_date")
        .join(_get_received_in_period(tables, period), join_keys, "left_anti")
        .join(visits.groupBy(join_keys).count(), join_keys, "left")
    )
    return (
        with_run_start(missing_days, ["hoscode"], "visit_date", "gap_start")
        .groupBy("hoscode", "gap_start")
        .agg(
            F.max("visit_date").alias("gap_end"),
            F.count("*").cast("int").alias("gap_days"),
            F.zeroifnull(F.sum("count")).alias("source_visits"),
        )
    )


def received_count_anomalies(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTED_PERIOD,
    min_peers: int = 5,
    threshold: float = 5.0,
) -> DataFrame:
    """Detect outliers in each facility's received daily totals.

    Weekdays and weekend days are scored separately, using the facility's median and median
    absolute deviation because both are robust to outliers.
    """
    peer_window = Window.partitionBy("hoscode", "weekend")
    deviation = F.col("day_total") - F.col("usual_total")
    return (
        _get_received_in_period(open_tables(spark, source), period)
        .withColumn("weekend", F.weekday("visit_date") >= _SATURDAY)
        .withColumn("day_total", VISIT_TYPE.total())
        .withColumn("peers", F.count("*").over(peer_window))
        .withColumn("usual_total", F.median("day_total").over(peer_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(peer_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter((F.col("peers") >= min_peers) & (F.abs("score") > threshold))
        .withColumn("visit_date", F.col("visit_date").cast("string"))
        .select(*REPORT_KEY, "day_total", "usual_total", "spread", "score")
    )


def _get_received_in_period(tables: Tables, period: Period) -> DataFrame:
    received = get_received_counts(tables).withColumn(
        "visit_date", F.col("visit_date").try_cast("date")
    )
    return received.filter(period.contains("visit_date"))
