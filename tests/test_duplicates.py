"""Test content-based duplicate detection against cases linked by shared case numbers."""

from __future__ import annotations

from datetime import date, timedelta

from tests.tables import collect_sorted_rows, make_staging_df
from vigilake.analytics.duplicates import find_linked_cases
from vigilake.analytics.lookalikes import find_probable_duplicates, find_similar_cases
from vigilake.analytics.queries import probable_duplicate_cases
from vigilake.sources.inputs import read_tables


def test_content_matching_finds_most_cases_linked_by_case_number(spark, sample_dir):
    tables = read_tables(
        spark, sample_dir, "faers_demographics", "faers_drugs", "faers_reactions"
    )
    components = dict(find_linked_cases(tables[0]).collect())
    matches = collect_sorted_rows(find_similar_cases(*tables), "caseid", "duplicate_of")
    true_positives = [
        (a, b) for a, b in matches if components.get(a, a) == components.get(b, b)
    ]
    assert len(true_positives) >= 0.8 * len(matches)
    assert len({case for pair in true_positives for case in pair}) >= 0.7 * len(
        components
    )


def test_reports_only_rare_unlinked_and_consistent_matches(spark):
    def make_case(case_id, drug, **overrides):
        day = date(2018, 1, 1) + timedelta(case_id)
        defaults = {
            "sex": "F",
            "age": case_id % 90,
            "event_dt_num": day,
            "init_fda_dt_num": day,
        }
        return (
            drug,
            defaults
            | {"primaryid": case_id, "caseid": case_id, "caseversion": 1}
            | overrides,
        )

    # Synthetic data: enough unrelated cases to make each date rare, then similar ones on rare drugs.
    cases = [make_case(case_id, "COMMON") for case_id in range(100, 2000)]
    shared = {"age": 50, "event_dt_num": date(2018, 2, 1)}
    cases += [
        make_case(1, "A", **shared),
        make_case(2, "A", **shared),
        make_case(3, "A", **shared | {"age": None}),
    ]
    cases += [make_case(4, "A", **shared | {"age": 80})]
    cases += [make_case(11, "B", **shared), make_case(12, "B", **shared, sex="M")]
    cases += [
        make_case(21, "C", **shared, mfr_num="C-1"),
        make_case(22, "C", **shared, mfr_num="C-1"),
    ]
    cases += [
        make_case(31, "D", **shared),
        make_case(32, "D", **shared, caseid=31, caseversion=2),
    ]
    cases += [make_case(41, None, **shared), make_case(42, None, **shared)]
    duplicate = {
        "age": 30,
        "event_dt_num": date(2018, 3, 1),
        "init_fda_dt_num": date(2018, 3, 9),
    }
    cases += [
        make_case(case_id, "COPIED", **duplicate) for case_id in range(5000, 6000)
    ]

    base_fields = {"age_cod": "YR", "event_dt": 20180101, "occr_country": "US"}
    ids = [{"primaryid": report["primaryid"]} for _, report in cases]
    suspect_drugs = [
        i | {"role_cod": "PS", "prod_ai": drug} for i, (drug, _) in zip(ids, cases)
    ]
    duplicates_df = find_probable_duplicates(
        make_staging_df(
            spark, "faers_demographics", *(base_fields | report for _, report in cases)
        ),
        make_staging_df(spark, "faers_drugs", *suspect_drugs),
        make_staging_df(
            spark,
            "faers_reactions",
            *(i | {"pt": t} for i in ids for t in ("Rash", None) * 2),
        ),
    )
    # Case 4's conflicting age invalidates no other pair; it can only match the case with a null age.
    expected = [(2, 1, "A"), (3, 1, "A"), (3, 2, "A"), (4, 3, "A")]
    expected += [(n, 5000, "COPIED") for n in range(5001, 6000)]
    assert (
        collect_sorted_rows(duplicates_df, "caseid", "duplicate_of", "drug") == expected
    )


def test_empty_input_returns_no_duplicates(spark, empty_dir):
    assert probable_duplicate_cases(spark, empty_dir).collect() == []
