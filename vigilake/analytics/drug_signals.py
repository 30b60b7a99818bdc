"""Drug-reaction associations: disproportionality signals and frequent pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.models.faers import SUSPECT_ROLES, latest_versions
from vigilake.operators.itemsets import frequent_pairs
from vigilake.operators.joins import count_by_key
from vigilake.session import materialize, materialize_concurrently

# The normal quantile of a two-sided 95% confidence interval.
_Z_95 = 1.96


def compute_reaction_signals(
    demographics: DataFrame, drugs: DataFrame, reactions: DataFrame, min_cases: int = 3
) -> DataFrame:
    """Compute disproportionality statistics for pairs of suspect ingredient and reaction.

    Only the latest version of each case is counted. `prr` is the proportional reporting ratio, `ror`
    the reporting odds ratio and `ror_lower` the lower bound of its 95% confidence interval.
    """
    cases = materialize(
        latest_versions(demographics).select("primaryid"), "latest_reports"
    )

    def select_case_terms(df: DataFrame, term_sql: str) -> DataFrame:
        terms = df.selectExpr("primaryid", term_sql).dropna().distinct()
        return terms.join(cases, "primaryid")

    suspects, case_reactions = materialize_concurrently(
        suspects=select_case_terms(
            drugs.filter(F.col("role_cod").isin(*SUSPECT_ROLES)),
            "prod_ai AS ingredient",
        ),
        effects=select_case_terms(reactions, "pt AS reaction"),
    )
    # 2x2 contingency table of cases: a = both, b = ingredient only, c = reaction only, d = neither.
    return (
        frequent_pairs(suspects, case_reactions, "primaryid", min_cases)
        .selectExpr(
            "*",
            "double(baskets) AS a",
            "double(left_baskets - baskets) AS b",
            "double(right_baskets - baskets) AS c",
            f"double({cases.count()} - left_baskets - right_baskets + baskets) AS d",
        )
        .selectExpr(
            "*",
            "if(b * c * d = 0, NULL, a * d / (b * c)) AS ror",
            "if(b * c * d = 0, NULL, sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS log_ror_error",
        )
        .selectExpr(
            "ingredient",
            "reaction",
            "baskets AS cases",
            "if(c = 0, NULL, (a / (a + b)) / (c / (c + d))) AS prr",
            "ror",
            f"ror * exp(-{_Z_95} * log_ror_error) AS ror_lower",
        )
    )


def find_frequent_pairs(
    drugs: DataFrame, reactions: DataFrame, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Return (drug name, reaction) pairs that make up at least `min_support` of all co-occurrences.

    Counts are exact. The total is derived from per-report counts, and names and reactions that are
    individually below the threshold are pruned before pairing.
    """
    drug_names, reaction_terms = materialize_concurrently(
        names=drugs.selectExpr("primaryid", "drugname AS drug_name")
        .dropna()
        .distinct(),
        effects=reactions.selectExpr("primaryid", "pt AS reaction").dropna().distinct(),
    )
    counts_per_report = count_by_key(
        {"names": drug_names, "effects": reaction_terms}, ["primaryid"]
    )
    total_pairs = counts_per_report.selectExpr("sum(names * effects)").first()[0] or 0
    pairs = frequent_pairs(
        drug_names, reaction_terms, "primaryid", math.ceil(total_pairs * min_support)
    )
    return pairs.selectExpr("drug_name", "reaction", "baskets AS reports")
