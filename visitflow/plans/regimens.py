"""Medication changes and regimen stability for patients with chronic conditions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.signatures import format_drug_totals, format_drug_codes
from visitflow.operators.joins import lookup_join
from visitflow.operators.keyed import get_latest_per_key, get_top_n_per_group
from visitflow.periods import ALL_DATES, ANALYSIS_DAY, Period
from visitflow.plans.baskets import BASKET_KEY
from visitflow.plans.pairing import (
    DEFAULT_RULES,
    RepeatRules,
    RepeatSearch,
    join_pair_details,
)
from visitflow.sources.tables import Source, open_tables
from visitflow.workspace import materialize

DRUG_CHANGES = ("started", "stopped", "raised", "lowered", "unchanged")

_CHAIN_SCHEMA = (
    "array<struct<vstdate: date, vn: string, origin_vn: string, origin_date: date,"
    " chain_length: int>>"
)


def basket_changes(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_DATES,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Count how often each drug was started, stopped, raised, lowered or unchanged per month.

    Each deduplicated pair, whether or not it is a repeat, counts once per drug in either basket.
    """
    search = RepeatSearch(open_tables(spark, source), period, rules)
    pairs = search.pairs()

    def classify_change(_: Column, current_qty: Column, prior_qty: Column) -> Column:
        return (
            F.when(prior_qty.isNull(), "started")
            .when(current_qty.isNull(), "stopped")
            .when(current_qty > prior_qty, "raised")
            .when(current_qty < prior_qty, "lowered")
            .otherwise("unchanged")
        )

    changes = F.map_zip_with(
        F.map_from_entries("contents"),
        F.map_from_entries("prior_contents"),
        classify_change,
    )
    return (
        join_pair_details(pairs, search.contents(pairs))
        .select(_visit_month(), F.explode(changes).alias("icode", "change"))
        .groupBy("visit_month", "icode")
        .agg(
            *(F.count_if(F.col("change") == name).alias(name) for name in DRUG_CHANGES)
        )
    )


def top_repeated_regimens(
    spark: SparkSession,
    source: Source,
    places: int = 10,
    period: Period = ALL_DATES,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each month's top repeated drug combinations, ranked by distinct patient count."""
    regimens = (
        RepeatSearch(open_tables(spark, source), period, rules)
        .repeats(with_contents=True)
        .groupBy(
            _visit_month(), format_drug_codes(F.col("contents.icode")).alias("regimen")
        )
        .agg(F.count_distinct("hn").alias("patients"), F.count("*").alias("repeats"))
    )
    order_by = [F.desc("patients"), F.desc("repeats"), F.asc("regimen")]
    return get_top_n_per_group(regimens, ["visit_month"], order_by, places).select(
        "visit_month", "place", "regimen", "patients", "repeats"
    )


def refills_due(
    spark: SparkSession,
    source: Source,
    today: date = ANALYSIS_DAY,
    horizon: int = 14,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """List the stable patients who are due back soon, so they can be offered a remote refill.

    A patient is stable if their latest basket is a repeat. The due date assumes the same refill
    interval again, and must fall within the ``horizon`` days after ``today``.
    """
    recent_period = Period.trailing(today, rules.lookback.max_gap)
    due_period = Period.trailing(today + timedelta(horizon), horizon)
    search = RepeatSearch(open_tables(spark, source), recent_period, rules)
    latest_baskets = get_latest_per_key(search.baskets(), ["hn"], ["vstdate", "vn"])
    due_pairs = (
        search.with_prior(
            lookup_join(search.tested(), latest_baskets, BASKET_KEY, "left_semi")
        )
        .withColumn(
            "due_date", F.date_add("vstdate", F.datediff("vstdate", "prior_date"))
        )
        .filter(due_period.contains("due_date"))
    )
    repeats = search.compare(materialize(due_pairs)).filter("is_repeat")
    return repeats.select(
        *BASKET_KEY, "due_date", format_drug_totals(F.col("contents")).alias("drugs")
    )


def repeat_chains(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_DATES,
    rules: RepeatRules = DEFAULT_RULES,
) -> DataFrame:
    """Trace each repeat back to the visit where its treatment began.

    A patient's repeats on the same day share one prior basket, and only a day's highest visit
    number can be a prior basket. Chains of any length can therefore be resolved in a single pass
    over one link per patient and day, then joined back to the repeats.
    """
    search = RepeatSearch(open_tables(spark, source), period, rules)
    repeats = materialize(
        search.repeats().select(*BASKET_KEY, "prior_vn", "prior_date")
    )
    links = F.sort_array(
        F.collect_list(F.struct("vstdate", "vn", "prior_vn", "prior_date"))
    )
    origins = (
        get_latest_per_key(repeats, ["hn", "vstdate"], ["vn"])
        .groupBy("hn")
        .agg(links.alias("links"))
        .select(
            "hn",
            F.inline(
                F.aggregate("links", F.array().cast(_CHAIN_SCHEMA), _append_chain_link)
            ),
        )
        .drop("vn")
    )
    chains = lookup_join(repeats.select(*BASKET_KEY), origins, ["hn", "vstdate"])
    return chains.withColumn("days_unchanged", F.datediff("vstdate", "origin_date"))


def _append_chain_link(traced: Column, link: Column) -> Column:
    """Append ``link`` to the ``traced`` accumulator, extending a chain or starting a new one."""

    def build_node(
        origin_vn: Column, origin_date: Column, chain_length: Column
    ) -> Column:
        return F.struct(
            link["vstdate"].alias("vstdate"),
            link["vn"].alias("vn"),
            origin_vn.alias("origin_vn"),
            origin_date.alias("origin_date"),
            chain_length.alias("chain_length"),
        )

    parents = F.filter(
        traced,
        lambda x: (x["vstdate"] == link["prior_date"]) & (x["vn"] == link["prior_vn"]),
    )
    child_nodes = F.transform(
        parents,
        lambda x: build_node(x["origin_vn"], x["origin_date"], x["chain_length"] + 1),
    )
    start_node = build_node(link["prior_vn"], link["prior_date"], F.lit(1))
    return F.array_append(traced, F.coalesce(F.get(child_nodes, 0), start_node))


def _visit_month() -> Column:
    return F.trunc("vstdate", "month").alias("visit_month")
