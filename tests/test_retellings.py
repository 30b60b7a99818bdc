"""Match scoring detects duplicate cases with few false positives."""

from __future__ import annotations

import math
import random
from collections import Counter
from contextlib import nullcontext
from datetime import date
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tests.plans import new_shuffle_bytes, list_shuffle_files
from tests.tables import frame, collect_sorted_rows, make_staging_df
from vigilake.analytics import matching
from vigilake.analytics.lookalikes import prepare_staged_cases
from vigilake.analytics.matching import MatchWeights, match_cases
from vigilake.analytics.retellings import (
    DIRECT_REPORT_WEIGHTS,
    prepare_direct_cases,
    find_direct_duplicates,
)
from vigilake.sources.inputs import read_tables

CASES_SCHEMA = """caseid long, sex string, age long, country string, event_day int, received int,
    suspects array<string>, drugs array<string>, reactions array<string>"""


def reference_match_scores(cases, weights):
    """Score all pairs that share a drug and a reaction by brute force. Conflicts score -inf."""
    total = len(cases)
    counts = Counter(
        item for c in cases for item in [c.country, *c.drugs, *c.reactions]
    )
    counts.update(
        (drug, reaction) for c in cases for drug in c.drugs for reaction in c.reactions
    )

    def score_field(a, b, weight):
        if a is None or b is None:
            return 0
        if isinstance(weight, float):
            return weight if a == b else -math.inf
        return (
            weight.same
            if a == b
            else weight.near if abs(a - b) <= weight.within else -math.inf
        )

    def score_drug(a, b, drug, reactions):
        rarity_given_drug = {
            r: (counts[drug] + 50) / (counts[drug, r] - 1) for r in reactions
        }
        rarities = sorted(
            (min(total / counts[r], rarity_given_drug[r]) for r in reactions),
            reverse=True,
        )
        role_penalty = (
            0 if drug in a.suspects and drug in b.suspects else weights.other_role
        )
        reaction_score = sum(
            math.log(rarity) / 2**rank for rank, rarity in enumerate(rarities)
        )
        return math.log(total / counts[drug]) - role_penalty + reaction_score

    for a, b in combinations(cases, 2):
        drugs, reactions = set(a.drugs) & set(b.drugs), set(a.reactions) & set(
            b.reactions
        )
        if drugs and reactions:
            delay = abs(a.received - b.received) / weights.receipt_days
            terms = [
                max(score_drug(a, b, drug, reactions) for drug in drugs),
                weights.drug_list * (len(drugs) - 1) / max(len(a.drugs), len(b.drugs)),
                math.log(len(reactions) / len(a.reactions) / len(b.reactions)),
                score_field(a.country, b.country, math.log(total / counts[a.country])),
                *(
                    score_field(a[c], b[c], getattr(weights, c))
                    for c in ("sex", "age", "event_day")
                ),
                max(weights.receipt - delay, weights.late_receipt),
            ]
            yield (b.caseid, a.caseid), sum(terms)


@pytest.mark.parametrize("weights", [MatchWeights(), DIRECT_REPORT_WEIGHTS])
def test_sub_blocking_matches_brute_force(spark, weights):
    rng = random.Random(0)

    def make_case(case_id):
        drugs, reactions = (
            sorted(
                {
                    f"{kind} {int(rng.paretovariate(0.6))}"
                    for _ in range(rng.randint(0, 4))
                }
            )
            for kind in ("drug", "effect")
        )
        values = (["F", "M"], range(40, 46), ["US", "US", "FR"], range(0, 30, 4))
        patient = [rng.choice([None, *choices]) for choices in values]
        return (
            case_id,
            *patient,
            case_id // 2 - case_id % 2 * 300,
            drugs[-1:],
            drugs,
            reactions,
        )

    # Synthetic cases: about half share one common drug, and about half one common reaction.
    cases = frame(spark, CASES_SCHEMA, [make_case(case_id) for case_id in range(600)])
    scores = reference_match_scores(cases.collect(), weights)
    expected = {pair: score for pair, score in scores if score >= math.log(0.01 * 600)}
    matches = match_cases(cases, weights, min_odds=0.01, block_cases=4).collect()
    assert len(matches) == len(expected) > 100
    assert {
        (row.caseid, row.duplicate_of): row.score for row in matches
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    ("weights", "min_odds"), [(MatchWeights(), 5), (DIRECT_REPORT_WEIGHTS, 50)]
)
def test_permuted_drugs_and_reactions_rarely_match(
    spark, sample_dir, weights, min_odds
):
    tables = read_tables(
        spark, sample_dir, "faers_demographics", "faers_drugs", "faers_reactions"
    )
    cases = prepare_staged_cases(*tables).toArrow().sort_by("caseid")
    rng = np.random.default_rng(0)
    for column in ("drugs", "reactions"):
        shuffled = cases[column].take(rng.permutation(len(cases)))
        cases = cases.drop_columns(column).append_column(column, shuffled)
    matches = match_cases(spark.createDataFrame(cases), weights, min_odds)
    assert matches.count() <= 0.001 * len(cases)


def test_direct_cases_match_despite_small_differences_but_not_across_patients(spark):
    def make_report(case_id, drugs, reactions, age=40, day=1):
        drug_rows = [
            {"role_cod": "PS", "drugname": name, "prod_ai": None} for name in drugs
        ]
        dates = {"event_dt_num": date(2018, 5, day), "fda_dt_num": date(2018, 6, 1)}
        return {
            "caseid": case_id,
            "age_yrs": age,
            "drugs": drug_rows,
            "reactions": reactions,
        } | dates

    # Synthetic data: unrelated cases, a duplicate, and another patient with the same drugs and reactions.
    earlier = [make_report(n, [f"drug {n}"], [f"effect {n}"]) for n in range(2, 300)]
    earlier += [make_report(1, ["A", "B", "C"], ["Rash", "Cough"])]
    later = [
        make_report(
            1, ["b ", "A", None], ["cough", "Rash", "Rash", "Itch"], age=41, day=3
        )
    ]
    later += [
        make_report(2, ["A", "B", "C"], ["Rash", "Cough"], age=70),
        make_report(3, [], None),
    ]
    inputs = (
        prepare_direct_cases(make_staging_df(spark, "faers_direct_cases", *rows))
        for rows in (earlier, later)
    )
    matches = find_direct_duplicates(*inputs).drop("score")
    assert collect_sorted_rows(matches) == [
        (1, 1, False, "B", ["A", "B"], ["cough", "rash"])
    ]


def make_similar_cases(spark, num_patients):
    """Build cases with identical drugs and reactions. Only the last two share both age and event date."""
    arrays = (["a"], ["a", "b"], ["cough", "rash"])
    cases = [
        (n, "F", n % 30 * 3, "US", n // 30 * 20, 0, *arrays)
        for n in range(num_patients)
    ]
    return frame(
        spark, CASES_SCHEMA, [*cases, (num_patients, *cases[-1][1:5], 1, *arrays)]
    )


def test_block_pairs_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(matching, "short_lived_shuffles", nullcontext, raising=False)
    files_before = list_shuffle_files(spark)
    matches = match_cases(make_similar_cases(spark, 1500), min_odds=0.001)
    assert new_shuffle_bytes(spark, files_before) < 5_000_000
    assert collect_sorted_rows(matches, "caseid", "duplicate_of") == [(1500, 1499)]


def test_multiple_passes_find_all_matches_and_clean_up_shuffle_files(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "_PASS_FINDINGS", 40)
    # Synthetic cases, two per drug.
    drugs = [[f"drug {n // 2}"] for n in range(100)]
    cases = [
        (n, "F", 40, "US", 0, n, drug, drug, ["rash"]) for n, drug in enumerate(drugs)
    ]
    files_before = list_shuffle_files(spark)
    matches = match_cases(frame(spark, CASES_SCHEMA, cases))
    assert collect_sorted_rows(matches, "caseid", "duplicate_of") == [
        (n + 1, n) for n in range(0, 100, 2)
    ]
    assert new_shuffle_bytes(spark, files_before) == 0


def test_staged_cases_are_not_compared_with_each_other(spark, monkeypatch):
    def make_duplicates(case_ids):
        # Synthetic reports of one incident that differ only in receipt date.
        cases = [(n, "F", 40, "US", 0, n, ["a"], ["a"], ["rash"]) for n in case_ids]
        return frame(spark, CASES_SCHEMA, cases)

    score_spy = Mock(wraps=matching._score)
    monkeypatch.setattr(matching, "_score", score_spy)
    monkeypatch.setattr(matching, "_MAX_BROADCAST_BLOCKS", 0, raising=False)
    matches = find_direct_duplicates(
        make_duplicates(range(50)), make_duplicates([50, 51])
    )
    assert collect_sorted_rows(matches, *matches.columns[:3]) == [
        (50, 49, False),
        (51, 50, True),
    ]
    assert score_spy.call_args.args[0].count() == 2 * 50 + 1
