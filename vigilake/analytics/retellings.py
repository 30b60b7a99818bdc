"""Near-duplicate detection for directly filed drug cases."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.analytics.lookalikes import substance_name
from vigilake.analytics.matching import AgreementWeights, MatchWeights, match_cases
from vigilake.functions.codes import normalize_sex
from vigilake.models.faers import PRIMARY_SUSPECT
from vigilake.operators.rows import union_all

# Patients and carers report later than manufacturers and are less accurate about ages, dates and
# drug roles, but they list most of the drugs.
DIRECT_REPORT_WEIGHTS = MatchWeights(
    age=AgreementWeights(same=4, near=1, within=2),
    event_day=AgreementWeights(same=5, near=1, within=14),
    receipt=1,
    receipt_days=60,
    late_receipt=-2,
    other_role=2,
    drug_list=8,
)


def prepare_direct_cases(direct_cases: DataFrame) -> DataFrame:
    """Normalize cases filed by patients or carers to the input schema of `match_cases`."""

    def get_substance(drug: Column) -> Column:
        return substance_name(drug.prod_ai, drug.drugname)

    suspects = F.filter("drugs", lambda drug: drug.role_cod == PRIMARY_SUSPECT)
    return direct_cases.select(
        "caseid",
        normalize_sex("sex").alias("sex"),
        F.col("age_yrs").alias("age"),
        F.upper(F.trim("occr_country")).alias("country"),
        F.unix_date("event_dt_num").alias("event_day"),
        F.unix_date("fda_dt_num").alias("received"),
        _to_sorted_set(suspects, get_substance).alias("suspects"),
        _to_sorted_set("drugs", get_substance).alias("drugs"),
        _to_sorted_set("reactions", lambda term: F.lower(F.trim(term))).alias(
            "reactions"
        ),
    )


def find_direct_duplicates(
    staged_cases: DataFrame, direct_cases: DataFrame, min_odds: float = 50
) -> DataFrame:
    """Return each direct case that duplicates another, with its best match as `duplicate_of`.

    The match is a staged case or, if `of_direct_case` is true, a direct case with a lower id.
    """
    tagged_cases = (
        cases.withColumn(
            "caseid", F.expr(f"struct({is_direct} AS direct, caseid AS id)")
        )
        for is_direct, cases in ((False, staged_cases), (True, direct_cases))
    )
    matches = match_cases(
        union_all(tagged_cases), DIRECT_REPORT_WEIGHTS, min_odds, sought="caseid.direct"
    )
    best_match = F.min_by(
        F.struct(*matches.columns), F.struct(-F.col("score"), "duplicate_of")
    )
    return (
        matches.groupBy("caseid")
        .agg(best_match.alias("best"))
        .select("best.*")
        .selectExpr(
            "caseid.id AS caseid",
            "duplicate_of.id AS duplicate_of",
            "duplicate_of.direct AS of_direct_case",
            *matches.columns[2:],
        )
    )


def _to_sorted_set(
    items: Column | str, transform_fn: Callable[[Column], Column]
) -> Column:
    return F.sort_array(
        F.array_distinct(F.array_compact(F.transform(items, transform_fn)))
    )
