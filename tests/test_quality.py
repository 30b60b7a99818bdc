"""Tests that audits pass valid data and detect injected errors, and repairs change only targeted values."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.tables import frame, collect_sorted_rows, make_staging_df
from vigilake.models.faers_repairs import DEMOGRAPHIC_REPAIRS, clean_demographics
from vigilake.operators import audits, profiles
from vigilake.operators.repairs import (
    RepairError,
    apply_repairs,
    validate_repairs,
    build_repair_log,
)
from vigilake.quality.queries import preview_staging
from vigilake.schemas import STAGING_TABLES
from vigilake.sources.inputs import read_table


def ids(spark, *values):
    return frame(spark, "id long", [(value,) for value in values])


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_primary_key_check(spark, key_type):
    unique_ids = [*range(-130, 130), 2**32, -(2**63), 2**63 - 1]
    for values, violations in (
        (unique_ids, 0),
        ([*unique_ids, 63, 63, -1, None], 4),
        ([], 0),
    ):
        df = ids(spark, *values).selectExpr(f"CAST(id AS {key_type}) AS id")
        expected = ("t", "pk", len(values), violations, violations == 0)
        assert collect_sorted_rows(audits.check_primary_key("t", df, "id")) == [
            expected
        ]


def test_primary_and_foreign_key_checks(spark):
    child_tables = {"sound": ids(spark, 1, 1, 2), "broken": ids(spark, 1, 9, 9, None)}
    child_tables["none"] = ids(spark)
    assert collect_sorted_rows(
        audits.check_keys("parent", ids(spark, 1, 1, 2, None), "id", child_tables)
    ) == [
        ("broken", "fk_id", 4, 3, False),
        ("none", "fk_id", 0, 0, True),
        ("parent", "pk", 4, 2, False),
        ("sound", "fk_id", 3, 0, True),
    ]


def test_duplicates_are_detected_only_when_surrogate_key_is_ignored(spark):
    df = frame(spark, "id long, t string", [(1, None), (2, None), (3, "a"), (4, "A")])
    assert collect_sorted_rows(audits.check_duplicates("t", df), "violations") == [(0,)]
    assert collect_sorted_rows(
        audits.check_duplicates("t", df, ignore=["id"]), "violations"
    ) == [(1,)]


def test_row_loss_check_counts_dropped_rows(spark):
    check_df = audits.check_row_loss("after", ids(spark, 1), ids(spark, 1, 2, 3))
    assert collect_sorted_rows(check_df) == [("after", "rows_kept", 1, 2, False)]


def test_profile_relations_reports_cardinality(spark):
    tables = {"a": ids(spark, 1, 1, None), "b": ids(spark, 1, 2), "c": ids(spark, 2, 3)}
    tables["d"] = ids(spark, 1, 1, 1, None)
    profile_df = profiles.profile_relations(tables, "id")
    assert collect_sorted_rows(
        profile_df, "relation", "relationship", "join_rows", "left_unmatched"
    ) == [
        ("a_b", "N-1", 2, 1),
        ("a_c", "N-1", 0, 3),
        ("a_d", "M-N", 6, 1),
        ("b_c", "1-1", 1, 1),
        ("b_d", "1-N", 3, 1),
        ("c_d", "1-N", 0, 2),
    ]


def test_preview_returns_five_unmodified_rows_per_table(spark, awkward_dir, empty_dir):
    preview_rows = preview_staging(spark, awkward_dir).collect()
    for table in STAGING_TABLES:
        rows = [row for row in preview_rows if row.table_name == table]
        assert [row.row_no for row in rows] == [1, 2, 3, 4, 5]
        source_row_counts = Counter(
            json.dumps({k: v for k, v in row.items() if v is not None}, default=str)
            for row in pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
            if table != "vaers_symptoms" or row["symptom2"] is not None
        )
        assert (
            Counter(json.dumps(json.loads(row.row_json)) for row in rows)
            <= source_row_counts
        )
    assert preview_staging(spark, empty_dir).collect() == []


def test_age_repairs(spark):
    cases = {
        (-3, "MON", None): (10, "MON", None),
        (44, "HR", "A"): (44, "YR", "A"),
        (-1, "WK", "A"): (10, "YR", "A"),
        (None, "DY", "A"): (None, "DY", "N"),
        (5, "HR", None): (5, "HR", None),
        (5, "hr", "A"): (5, "hr", "A"),
    }
    columns = ("primaryid", "age", "age_cod", "age_grp")
    input_df = make_staging_df(
        spark,
        "faers_demographics",
        *(dict(zip(columns, (i, *c))) for i, c in enumerate(cases)),
    )
    assert [
        r[1:] for r in collect_sorted_rows(clean_demographics(input_df), *columns)
    ] == list(cases.values())
    assert collect_sorted_rows(
        build_repair_log(input_df, DEMOGRAPHIC_REPAIRS), "primaryid", "repairs"
    )[2] == (
        2,
        ["null_sender", "negative_age", "adult_in_weeks"],
    )


def test_date_repairs_change_only_known_bad_dates(spark):
    input_dates = [
        date(1018, 1, 21),
        date(2108, 9, 26),
        date(2019, 8, 29),
        date(2016, 2, 29),
    ]
    input_df = make_staging_df(
        spark, "faers_demographics", *({"event_dt_num": day} for day in input_dates)
    )
    repaired_dates = [
        row.event_dt_num for row in clean_demographics(input_df).collect()
    ]
    assert repaired_dates == [date(2018, 1, 21), date(2018, 9, 26), *input_dates[2:]]


def test_repairs_are_commutative_and_idempotent(spark, awkward_dir):
    input_df = read_table(spark, awkward_dir, "faers_demographics")
    sequential_df = input_df
    for repair in reversed(DEMOGRAPHIC_REPAIRS):
        sequential_df = apply_repairs(sequential_df, [repair])
    cleaned_df = clean_demographics(input_df)
    assert (
        collect_sorted_rows(cleaned_df)
        == collect_sorted_rows(sequential_df)
        == collect_sorted_rows(clean_demographics(cleaned_df))
    )

    validate_repairs(cleaned_df, DEMOGRAPHIC_REPAIRS)
    with pytest.raises(RepairError, match="negative_age"):
        validate_repairs(input_df, DEMOGRAPHIC_REPAIRS)
