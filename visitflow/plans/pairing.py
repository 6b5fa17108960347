"""Repeat-medication detection, shared by the report and all its analyses.

1. A basket is *tested* if it falls in the period and its visit has a cohort diagnosis and no
   procedure.
2. It is *paired* with the same patient's latest basket in the lookback window. A visit billed on
   several days is deduplicated to one pair.
3. The pair is a *repeat* if both baskets have the same drugs in the same quantities and the same
   diagnoses. If they differ, there is no fallback to an older basket.

The report runs these steps in :meth:`RepeatSearch.outcomes`, which compares basket digests. For a
short period, most baskets in the lookback range are never compared, so dates are paired first and
only their baskets are hashed. For a long period, every basket is hashed and its digest is carried
through the lookback window. Analyses that select their own pairs, or need the details of both
baskets, pair the keys first and build contents and diagnosis sets for those pairs only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.diagnoses import CHRONIC_PATTERN, CODE_NORMALIZERS
from visitflow.functions.signatures import equal_and_nonempty, digests_equal, set_digest
from visitflow.functions.text import is_full_match
from visitflow.operators.asof import latest_in_lookback
from visitflow.operators.frames import union_all
from visitflow.operators.joins import lookup_join
from visitflow.operators.keyed import get_latest_per_key
from visitflow.periods import DEFAULT_LOOKBACK, Lookback, Period
from visitflow.plans.baskets import (
    BASKET_KEY,
    collect_basket_contents,
    collect_diagnosis_codes,
    drug_lines,
    find_prior_baskets,
)
from visitflow.session import SKEW_SETTINGS, changed_settings
from visitflow.sources.tables import Tables
from visitflow.workspace import materialize


@dataclass(frozen=True)
class RepeatRules:
    """Repeat detection settings: cohort pattern, lookback and diagnosis code normalization."""

    cohort: str = CHRONIC_PATTERN
    lookback: Lookback = DEFAULT_LOOKBACK
    code_reading: str = "exact"

    def __post_init__(self) -> None:
        if self.code_reading not in CODE_NORMALIZERS:
            raise ValueError(f"codes can be read as {', '.join(CODE_NORMALIZERS)}")


DEFAULT_RULES = RepeatRules()


class RepeatSearch:
    """Repeat-medication detection steps for one period.

    With ``per_facility``, every step includes ``hoscode`` in its key, so patient and visit numbers
    that collide in pooled data are never matched across facilities.
    """

    def __init__(
        self,
        tables: Tables,
        period: Period,
        rules: RepeatRules = DEFAULT_RULES,
        per_facility: bool = False,
    ) -> None:
        self.period = period
        self.rules = rules
        self.scope = ("hoscode",) if per_facility else ()
        scope_cols = [tables.facility()] if per_facility else []

        scan_period = period.extended_back(rules.lookback.max_gap)
        code = CODE_NORMALIZERS[rules.code_reading](F.col("icd10")).alias("icd10")
        lines = drug_lines(tables, scan_period).select(
            *scope_cols, *BASKET_KEY, "icode", "qty"
        )
        diagnoses = tables["ovstdiag"].select(*scope_cols, "vn", code)
        self.lines = tables.for_rereading(lines)
        self.diagnoses = tables.for_rereading(diagnoses.dropna(subset=["vn", "icd10"]))
        self.procedures = (
            tables["doctor_operation"].select(*scope_cols, "vn").dropna(subset="vn")
        )

    def baskets(self) -> DataFrame:
        """Return the keys of all baskets in the period."""
        period_lines = self.lines.filter(self.period.contains("vstdate"))
        return period_lines.select(*self.scope, *BASKET_KEY).distinct()

    def in_cohort(self) -> Column:
        """Return a predicate for diagnosis rows that match the cohort pattern."""
        return is_full_match(F.col("icd10"), self.rules.cohort)

    def findings(self, baskets: DataFrame) -> DataFrame:
        """Return the diagnoses (``icd10``) and procedures (``operated``) for the baskets' visits.

        Neither table has a visit date, so a join prunes the full history before aggregation. If
        the period has no start date, pruning gains nothing and rows for all visits are returned.
        """
        all_findings = union_all(
            [self.diagnoses, self.procedures.withColumn("operated", F.lit(True))]
        )
        if self.period.first is None:
            return all_findings
        visit_keys = baskets.select(*self.scope, "vn").distinct()
        # Avoid a semi join: Spark would push it below the union and shuffle separately per table.
        return lookup_join(all_findings, visit_keys, visit_keys.columns)

    def tested(self, in_cohort: Column | None = None) -> DataFrame:
        """Return the keys of the tested baskets. ``in_cohort`` overrides the cohort predicate."""
        visit_key = [*self.scope, "vn"]
        cohort_filter = self.in_cohort() if in_cohort is None else in_cohort
        period_lines = self.lines.filter(self.period.contains("vstdate"))
        findings = self.findings(period_lines).filter(cohort_filter | F.col("operated"))
        eligible = (
            findings.groupBy(*visit_key)
            .agg(_is_eligible(cohort_filter))
            .filter("eligible")
        )
        return lookup_join(self.baskets(), eligible, visit_key, "left_semi")

    def outcomes(self, with_contents: bool = False) -> DataFrame:
        """Return deduplicated pairs with ``is_repeat`` and, optionally, the tested ``contents``."""
        basket_cols = [
            *self.scope,
            *BASKET_KEY,
            *(["contents"] if with_contents else []),
        ]
        is_bounded = None not in (self.period.first, self.period.last)
        is_short = is_bounded and self.period.length <= self.rules.lookback.max_gap
        baskets, priors = (
            self._pair_then_describe(basket_cols)
            if is_short
            else self._describe_then_pair(basket_cols)
        )
        is_repeat = digests_equal("digest", "prior_digest").alias("is_repeat")
        pairs = lookup_join(
            baskets.filter("eligible"), priors, [*self.scope, "hn", "vstdate"]
        )
        pairs = pairs.select(*basket_cols, "prior_vn", "prior_date", is_repeat)
        return deduplicate_pairs(pairs, self.scope)

    def with_prior(self, baskets: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``prior_vn`` and ``prior_date`` to baskets in the period."""
        priors = find_prior_baskets(self.lines, self.rules.lookback, self.scope)
        period_priors = priors.filter(self.period.contains("vstdate"))
        return lookup_join(baskets, period_priors, [*self.scope, "hn", "vstdate"], how)

    def pairs(self) -> DataFrame:
        """Return deduplicated pairs, materialized because downstream steps read them repeatedly."""
        return materialize(
            deduplicate_pairs(self.with_prior(self.tested()), self.scope)
        )

    def contents(self, pairs: DataFrame) -> DataFrame:
        """Return the ``contents`` of both baskets in each pair."""
        basket_keys = get_paired_basket_keys(pairs, self.scope).distinct()
        lines = lookup_join(self.lines, basket_keys, basket_keys.columns, "left_semi")
        return collect_basket_contents(lines, self.scope)

    def codes(self, baskets: DataFrame) -> DataFrame:
        """Return the diagnosis ``codes`` for the baskets' visits."""
        visit_keys = baskets.select(*self.scope, "vn").distinct()
        diagnoses = lookup_join(
            self.diagnoses, visit_keys, visit_keys.columns, "left_semi"
        )
        return collect_diagnosis_codes(diagnoses, self.scope)

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs with the columns added by :func:`compare_pairs`."""
        codes = self.codes(get_paired_basket_keys(pairs, self.scope))
        return compare_pairs(pairs, self.contents(pairs), codes, self.scope)

    def repeats(self, with_contents: bool = False) -> DataFrame:
        """Return the deduplicated pairs that are repeats."""
        return self.outcomes(with_contents).filter("is_repeat")

    def _describe(
        self, baskets: DataFrame, findings: DataFrame, basket_cols: Sequence[str]
    ) -> DataFrame:
        """Compute each basket's ``eligible`` flag and a ``digest`` of its drugs and diagnoses."""
        visit_key = [*self.scope, "vn"]
        code_digest = set_digest(F.sort_array(F.collect_set("icd10"))).alias("code_key")
        visits = findings.groupBy(*visit_key).agg(
            _is_eligible(self.in_cohort()), code_digest
        )
        digest = F.unhex(
            F.sha2(F.concat(set_digest(F.col("contents")), "code_key"), 256)
        )
        enriched = lookup_join(baskets, visits, visit_key, "left")
        return materialize(
            enriched.select(*basket_cols, "eligible", digest.alias("digest"))
        )

    def _describe_then_pair(
        self, basket_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Hash all baskets; return those in the period and the prior one per patient and date."""
        patient_key = [*self.scope, "hn"]
        in_period = self.period.contains("vstdate")
        contents = collect_basket_contents(self.lines, self.scope)
        baskets = self._describe(contents, self.findings(self.lines), basket_cols)
        prior = latest_in_lookback(patient_key, "vstdate", "last", self.rules.lookback)
        priors = (
            baskets.groupBy(*patient_key, "vstdate")
            .agg(F.max(F.struct("vn", "digest")).alias("last"))
            .select(*patient_key, "vstdate", prior.alias("prior"))
            .filter(in_period & F.col("prior").isNotNull())
        )
        return baskets.filter(in_period), priors.select(
            *patient_key,
            "vstdate",
            F.col("prior.last.vn").alias("prior_vn"),
            F.col("prior.vstdate").alias("prior_date"),
            F.col("prior.last.digest").alias("prior_digest"),
        )

    def _pair_then_describe(
        self, basket_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`_describe_then_pair`, but hash only the baskets that belong to a pair."""
        with changed_settings(self.lines.sparkSession, SKEW_SETTINGS):
            contents = materialize(self._contents_by_tested_date())
        baskets = self._describe(
            contents, self.findings(contents), [*basket_cols, "tested_date"]
        )
        priors = baskets.filter("vstdate < tested_date").select(
            *self.scope,
            "hn",
            F.col("tested_date").alias("vstdate"),
            F.col("vn").alias("prior_vn"),
            F.col("vstdate").alias("prior_date"),
            F.col("digest").alias("prior_digest"),
        )
        return baskets.filter("vstdate = tested_date"), priors

    def _contents_by_tested_date(self) -> DataFrame:
        """Collect same-day and prior basket contents for each patient's paired ``tested_date``."""
        priors = find_prior_baskets(self.lines, self.rules.lookback, self.scope)
        pair_sides = priors.filter(self.period.contains("vstdate")).select(
            *(F.col(name).alias(f"side_{name}") for name in (*self.scope, "hn")),
            F.explode(F.array("vstdate", "prior_date")).alias("side_date"),
            F.col("vstdate").alias("tested_date"),
            "prior_vn",
        )
        # Plain equi-join keys let the sums skip a shuffle, unless Spark splits a skewed partition.
        join_conditions = [
            F.col("hn") == F.col("side_hn"),
            F.col("vstdate") == F.col("side_date"),
            *(F.equal_null(name, f"side_{name}") for name in self.scope),
            (F.col("vstdate") == F.col("tested_date")) | F.equal_null("vn", "prior_vn"),
        ]
        lines = self.lines.join(pair_sides, join_conditions)
        return collect_basket_contents(
            lines, [*self.scope, "tested_date"], gathered=True
        )


def _is_eligible(in_cohort: Column) -> Column:
    """Return an aggregate that is true if a visit has a cohort diagnosis and no procedure."""
    return (F.bool_or(in_cohort) & (F.count("operated") == 0)).alias("eligible")


def deduplicate_pairs(pairs: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the latest pair for each tested visit, which also has the latest prior basket."""
    return get_latest_per_key(pairs, [*scope_cols, "hn", "vn"], ["vstdate"])


def get_paired_basket_keys(
    pairs: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each pair into the keys of its two baskets."""
    stack_expr = "stack(2, vn, vstdate, prior_vn, prior_date) AS (vn, vstdate)"
    return pairs.selectExpr(*scope_cols, "hn", stack_expr)


def join_pair_details(
    pairs: DataFrame, details: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the tested basket's details, and the prior basket's as ``prior_<name>``."""
    key_cols = [*scope_cols, *BASKET_KEY]
    renames = {
        name: f"prior_{name}" for name in details.columns if name not in key_cols
    }
    prior_details = details.withColumnsRenamed(
        {"vn": "prior_vn", "vstdate": "prior_date", **renames}
    )
    prior_key_cols = [*scope_cols, "hn", "prior_vn", "prior_date"]
    return lookup_join(
        lookup_join(pairs, details, key_cols), prior_details, prior_key_cols
    )


def compare_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    codes: DataFrame,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the non-null flags ``same_drugs``, ``same_diagnoses`` and ``is_repeat``.

    Also adds both baskets' ``contents`` and any extra columns of ``codes``. The code arrays are
    dropped: only their bounded-size digests are replicated to each basket of a visit number.
    """
    code_digests = codes.withColumn("code_key", set_digest(F.col("codes"))).drop(
        "codes"
    )
    details = lookup_join(contents, code_digests, [*scope_cols, "vn"], "left")
    same_drugs = equal_and_nonempty(F.col("contents"), F.col("prior_contents"))
    same_diagnoses = digests_equal("code_key", "prior_code_key")
    match_flags = {
        "same_drugs": same_drugs,
        "same_diagnoses": same_diagnoses,
        "is_repeat": same_drugs & same_diagnoses,
    }
    return join_pair_details(pairs, details, scope_cols).withColumns(match_flags)
