"""A unified table of drug and vaccine reports, and the comparisons built on it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.ages import age_band, completed_years, round_age
from vigilake.functions.codes import normalize_sex
from vigilake.functions.dates import in_year, month_number
from vigilake.models.faers import with_outcome_flags
from vigilake.models.faers_repairs import clean_demographics
from vigilake.operators.rows import create_small_df
from vigilake.reports.comparisons import OUTCOMES
from vigilake.reports.scope import DEFAULT_SCOPE
from vigilake.schemas import BIGINT, DOUBLE, STRING, schema_of

ADJUSTED_SHARES_SCHEMA = schema_of(
    product_kind=STRING,
    cases=BIGINT,
    death_share=DOUBLE,
    hospitalization_share=DOUBLE,
    adjusted_death_share=DOUBLE,
    adjusted_hospitalization_share=DOUBLE,
    effective_cases=DOUBLE,
)

_MARGINS = ("age_band", "sex", "month")


def unify_cases(
    demographics: DataFrame, outcomes: DataFrame, events: DataFrame
) -> DataFrame:
    """Union staged FAERS and VAERS reports with common date, sex, age and outcome flag columns."""
    drug_cases = with_outcome_flags(clean_demographics(demographics), outcomes).select(
        F.lit("drug").alias("product_kind"),
        F.col("primaryid").alias("report_id"),
        F.col("event_dt_num").alias("event_date"),
        normalize_sex("sex").alias("sex"),
        completed_years("age", "age_cod").alias("age_yrs"),
        *(outcome.drug_column for outcome in OUTCOMES),
    )
    vaccine_cases = events.select(
        F.lit("vaccine").alias("product_kind"),
        F.col("vaers_id").alias("report_id"),
        F.col("onset_date").alias("event_date"),
        normalize_sex("sex").alias("sex"),
        round_age("age_yrs").alias("age_yrs"),
        *(
            F.expr(f"coalesce({o.vaccine_column}, false) AS {o.drug_column}")
            for o in OUTCOMES
        ),
    )
    return drug_cases.unionByName(vaccine_cases)


def severity_by_age_band(cases: DataFrame) -> DataFrame:
    """Return the death share per product kind and age band, and its ratio to the adult share."""
    adult_share = F.max(F.expr("if(age_band = 'adult', death_share, NULL)"))
    product_window = Window.partitionBy("product_kind")
    return (
        _count_outcomes(cases.withColumn("age_band", age_band("age_yrs")), "age_band")
        .withColumn("death_share", F.col("deaths") / F.col("cases"))
        .withColumn(
            "death_ratio", F.try_divide("death_share", adult_share.over(product_window))
        )
    )


def adjusted_shares(
    cases: DataFrame, year: int = DEFAULT_SCOPE.year, iterations: int = 20
) -> DataFrame:
    """Return outcome shares after raking each product kind to pooled age, sex and month margins.

    Reports with the same age band, sex and month always have the same weight, so Spark aggregates
    them into at most 2 x 4 x 2 x 12 cells, which are then raked on the driver.
    """
    complete_cases = cases.where(in_year("event_date", year)).dropna(
        subset=["sex", "age_yrs"]
    )
    margin_columns = {
        "age_band": age_band("age_yrs"),
        "month": month_number("event_date"),
    }
    cell_counts = _count_outcomes(complete_cases.withColumns(margin_columns), *_MARGINS)
    all_cells = pd.DataFrame(cell_counts.collect(), columns=cell_counts.columns)

    results = []
    for product_kind, cells in all_cells.groupby("product_kind"):
        weights = pd.Series(1.0, cells.index)
        for margin in _MARGINS * iterations:
            target_shares = (
                all_cells.groupby(margin).cases.sum() / all_cells.cases.sum()
            )
            weighted_totals = (weights * cells.cases).groupby(cells[margin]).sum()
            weights *= cells[margin].map(target_shares / weighted_totals)
        case_count = int(cells.cases.sum())
        total_weight = weights @ cells.cases
        results.append(
            (
                product_kind,
                case_count,
                cells.deaths.sum() / case_count,
                cells.hospitalizations.sum() / case_count,
                weights @ cells.deaths / total_weight,
                weights @ cells.hospitalizations / total_weight,
                total_weight**2 / (weights**2 @ cells.cases),
            )
        )
    return create_small_df(cases.sparkSession, results, ADJUSTED_SHARES_SCHEMA)


def _count_outcomes(cases: DataFrame, *group_columns: str) -> DataFrame:
    return cases.groupBy("product_kind", *group_columns).agg(
        F.count("*").alias("cases"),
        F.count_if("died").alias("deaths"),
        F.count_if("hospitalized").alias("hospitalizations"),
    )
