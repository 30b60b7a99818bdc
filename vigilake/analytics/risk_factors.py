"""Analyses of vaccine report outcomes by patient and dose attributes.

The results describe reports only, and an association does not imply causation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.text import parse_list_items
from vigilake.models.vaers import report_types
from vigilake.operators.joins import large

_PATIENT_ATTRIBUTES = (
    "'state', state, 'sex', sex, 'age_decade', string(floor(age_yrs / 10))"
)
_DOSE_ATTRIBUTES = "'vax_type', vax_type, 'vax_manu', vax_manu, 'vax_route', vax_route"


def compute_death_associations(events: DataFrame, doses: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between death and each patient or dose attribute.

    A report contributes one observation per distinct non-null value of the attribute.
    """

    def unpivot_attributes(
        df: DataFrame, passthrough_col: str, attributes: str
    ) -> DataFrame:
        unpivoted = df.selectExpr(
            passthrough_col, f"explode(map({attributes})) AS (attribute_name, level)"
        )
        return unpivoted.filter("level IS NOT NULL")

    patient_observations = unpivot_attributes(events, "died", _PATIENT_ATTRIBUTES)
    dose_observations = unpivot_attributes(
        doses, "vaers_id", _DOSE_ATTRIBUTES
    ).distinct()
    level_counts = (
        dose_observations.join(large(events), "vaers_id")
        .select(*patient_observations.columns)
        .unionByName(patient_observations)
        .groupBy("attribute_name", "level")
        .agg(F.count("*").alias("seen"), F.count_if("died").alias("fatal"))
    )
    death_rates = level_counts.groupBy("attribute_name").agg(
        F.expr("sum(fatal) / sum(seen) AS rate")
    )
    # A level's two contingency cells deviate equally from expectation, so one term covers both.
    chi_square_sql = (
        "sum(try_divide(pow(fatal - seen * rate, 2), seen * rate * (1 - rate)))"
    )
    # Safe to broadcast: there is only one rate per attribute.
    return (
        level_counts.join(F.broadcast(death_rates), "attribute_name")
        .groupBy("attribute_name")
        .agg(
            F.sum("seen").alias("observations"),
            F.sum("fatal").alias("deaths"),
            F.count("*").alias("levels"),
            F.expr(f"if(count(*) > 1, {chi_square_sql}, NULL) AS chi_square"),
        )
        .withColumn("cramers_v", F.expr("sqrt(chi_square / observations)"))
    )


def outcomes_by_illness(events: DataFrame) -> DataFrame:
    """Count reports, deaths and hospitalisations per illness in the free-text `cur_ill` column."""
    return (
        events.select(
            "died", "hospital", F.explode(parse_list_items("cur_ill")).alias("illness")
        )
        .groupBy("illness")
        .agg(
            F.count("*").alias("reports"),
            F.count_if("died").alias("deaths"),
            F.count_if("hospital").alias("hospitalizations"),
        )
        .withColumn("death_share", F.expr("deaths / reports"))
    )


def compute_onset_quantiles(
    events: DataFrame, doses: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of days from vaccination to onset for each vaccine type.

    Delays are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    delays = events.selectExpr(
        "vaers_id", "bigint(datediff(onset_date, vax_date)) AS delay"
    )
    histogram = (
        report_types(doses)
        .join(large(delays.filter("delay >= 0")), "vaers_id")
        .groupBy("vax_type", "delay")
        .count()
    )
    type_window = Window.partitionBy("vax_type")
    return (
        histogram.withColumn("reports", F.sum("count").over(type_window))
        .withColumn("reached", F.sum("count").over(type_window.orderBy("delay")))
        .groupBy("vax_type", "reports")
        .agg(
            *(
                F.expr(
                    f"min(delay) FILTER (WHERE reached * 100 >= reports * {p}) AS p{p}"
                )
                for p in percentiles
            )
        )
    )
