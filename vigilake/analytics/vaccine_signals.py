"""Vaccine-symptom associations and symptom co-occurrence.

All counts are of distinct reports: duplicate rows and a symptom's column position are ignored.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.ages import AGE_BANDS, OLDEST_BAND, UNKNOWN_BAND, age_band
from vigilake.functions.codes import SEXES, normalize_sex
from vigilake.models.vaers import report_symptoms, report_types
from vigilake.operators.itemsets import frequent_itemsets
from vigilake.operators.joins import large
from vigilake.operators.rows import top_per_group
from vigilake.session import materialize

# One stratum per age band and sex. An empty suffix means the sex is unknown.
_STRATA = [
    band + sex
    for band in (*AGE_BANDS, OLDEST_BAND, UNKNOWN_BAND)
    for sex in ("", *SEXES)
]


def count_type_symptom_pairs(doses: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Count `reports` for each observed (`vax_type`, `symptom`) pair."""
    pairs = report_types(doses).join(large(report_symptoms(symptoms)), "vaers_id")
    return pairs.groupBy("vax_type", "symptom").agg(F.count("*").alias("reports"))


def top_symptoms(doses: DataFrame, symptoms: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most reported symptoms per vaccine type, with their share of its reports."""
    pair_counts = count_type_symptom_pairs(doses, symptoms)
    top_pairs = top_per_group(
        pair_counts, "vax_type", [F.desc("reports"), "symptom"], limit, "symptom_rank"
    )
    return top_pairs.join(
        report_types(doses).groupBy("vax_type").count(), "vax_type"
    ).selectExpr(
        "vax_type",
        "symptom_rank",
        "symptom",
        "reports",
        "reports / count AS report_share",
    )


def compute_symptom_signals(
    events: DataFrame, doses: DataFrame, symptoms: DataFrame, min_reports: int = 3
) -> DataFrame:
    """Compute observed and expected reports per type and symptom, adjusted for age band and sex.

    `odds_ratio` is the Mantel-Haenszel estimate over the strata. Counts are stored as arrays with
    one element per stratum, so each pair is a single row that includes its zero-count strata.
    """
    stratum_label = F.concat_ws("", age_band("age_yrs"), normalize_sex("sex"))
    stratum = F.array_position(F.lit(_STRATA), stratum_label).alias("stratum")
    reports = events.select("vaers_id", stratum)
    stratum_counts = F.expr(
        f"array({', '.join(f'count_if(stratum = {s + 1})' for s in range(len(_STRATA)))})"
    )
    type_reports = report_types(doses).join(large(reports), "vaers_id")
    symptom_reports = large(report_symptoms(symptoms))

    def count_by_stratum(df: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(stratum_counts.alias(output_col))

    return (
        count_by_stratum(
            type_reports.join(symptom_reports, "vaers_id"),
            "both",
            "vax_type",
            "symptom",
        )
        .withColumn("reports", F.expr("aggregate(both, 0L, (total, a) -> total + a)"))
        .filter(F.col("reports") >= min_reports)
        .join(count_by_stratum(type_reports, "typed", "vax_type"), "vax_type")
        .join(
            count_by_stratum(
                symptom_reports.join(reports, "vaers_id"), "listed", "symptom"
            ),
            "symptom",
        )
        .withColumn("n", reports.agg(stratum_counts).scalar())
        .select(
            "vax_type",
            "symptom",
            "reports",
            _sum_over_strata("typed[s]", "listed[s]").alias("expected"),
            F.try_divide(
                _sum_over_strata("both[s]", "n[s] - typed[s] - listed[s] + both[s]"),
                _sum_over_strata("typed[s] - both[s]", "listed[s] - both[s]"),
            ).alias("odds_ratio"),
        )
    )


def frequent_symptom_sets(
    symptoms: DataFrame,
    min_reports: int = 5,
    min_support: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two or more symptoms that meet both `min_reports` and `min_support`."""
    total_reports = symptoms.select("vaers_id").distinct().count()
    min_count = max(min_reports, math.ceil(total_reports * min_support))
    symptom_reports = materialize(report_symptoms(symptoms), "report_symptoms")
    return frequent_itemsets(
        symptom_reports, "vaers_id", min_count, max_size
    ).selectExpr(
        "items AS symptoms",
        "bigint(size(items)) AS set_size",
        "baskets AS reports",
        f"baskets / {total_reports} AS support",
    )


def _sum_over_strata(left_sql: str, right_sql: str) -> Column:
    """Sum `left_sql * right_sql / n` over non-empty strata. Both use `s` as the stratum index."""
    term = f"if(n[s] = 0, 0, double({left_sql}) * ({right_sql}) / n[s])"
    return F.expr(
        f"aggregate(sequence(0, {len(_STRATA) - 1}), 0D, (total, s) -> total + {term})"
    )
