"""Tests for data model rules easily lost in a refactor, with hand-computed expected values."""

from __future__ import annotations

import json
from pathlib import Path

from tests.tables import collect_sorted_rows, make_staging_df
from vigilake.models import faers, vaers
from vigilake.models.entities import audit_entities, write_entities
from vigilake.plans.standardize import standardize_events, standardize_vaccinations


def write_vaccine_tables(spark, zone, *doses):
    inputs = {
        "events": make_staging_df(spark, "vaers_events", {"vaers_id": 1}),
        "vaccines": make_staging_df(
            spark, "vaers_vaccines", *({"vaers_id": 1} | dose for dose in doses)
        ),
    }
    return write_entities(
        vaers.SOURCE.only("vaccination", "adverse_event").entities, inputs, zone
    )


def test_vaccinations_deduplicate_across_lots_and_fan_out_across_types(spark, zone):
    tables = write_vaccine_tables(
        spark,
        zone,
        {"vax_name": "FLU", "vax_type": "FLU3", "vax_lot": "A"},
        {"vax_name": "FLU", "vax_type": "FLU3", "vax_lot": "B"},
        {"vax_name": "FLU", "vax_type": "FLU4", "vaers_id": 99},
        {"vax_name": None},
    )
    assert collect_sorted_rows(tables["vaccine"]) == [
        (1, None, None),
        (2, "FLU", "FLU3"),
        (3, "FLU", "FLU4"),
    ]
    assert collect_sorted_rows(tables["vaccination"], "vaers_id", "vax_id") == [
        (1, None),
        (1, 2),
        (1, 3),
    ]


def test_filling_null_codes_preserves_resulting_duplicates(spark, zone, tmp_path):
    dose = {"vax_name": "FLU"}
    tables = write_vaccine_tables(spark, zone, dose, dose | {"vax_route": "UN"})
    run = standardize_vaccinations(tables, zone, str(tmp_path))
    assert (
        collect_sorted_rows(run.table, "v_fundby", "vax_route", "vax_site")
        == [("UNK", "UN", "UN")] * 2
    )
    assert dict(collect_sorted_rows(run.checks, "check_name", "violations")) == {
        "pk": 0,
        "fk_vaers_id": 0,
        "fk_vax_id": 0,
        "fk_manu_id": 2,
    }
    assert {stage.name for stage in Path(run.snapshots).iterdir()} == {
        "input",
        "filled",
    }


def test_each_standardization_run_writes_separate_snapshots(spark, zone, tmp_path):
    reports = [
        {"vaers_id": 1, "recovd": "N"},
        {"vaers_id": 1, "recovd": "?", "birth_defect": "N"},
    ]
    events_df = vaers.adverse_event(make_staging_df(spark, "vaers_events", *reports))
    first_run, second_run = (
        standardize_events(df, zone, str(tmp_path))
        for df in (events_df, events_df.limit(1))
    )
    assert dict(collect_sorted_rows(first_run.checks, "check_name", "violations")) == {
        "pk": 1,
        "known_recovd": 1,
        "known_birth_defect": 1,
    }
    assert set(tmp_path.iterdir()) == {
        Path(first_run.snapshots),
        Path(second_run.snapshots),
    }
    assert zone.read("adverse_event_std").count() == 1

    def read_snapshot(stage):
        row = json.loads(
            "".join(
                p.read_text() for p in Path(second_run.snapshots, stage).glob("part-*")
            )
        )
        return row.get("recovd"), row.get("birth_defect"), row.get("died")

    assert [
        read_snapshot(stage) for stage in ("input", "recovd", "birth_defect", "flags")
    ] == [
        ("N", None, None),
        (False, None, None),
        (False, False, None),
        (False, False, False),
    ]


def test_audit_detects_orphans_null_names_and_unknown_units(spark, zone):
    report = {"mfr_sndr": "ACME"}
    rows_by_feed = {
        "demographics": [
            report | {"primaryid": 1, "age": 40},
            report | {"primaryid": 2, "age_cod": "MON"},
        ],
        "drugs": [{"primaryid": 1, "drug_seq": 1, "prod_ai": "X"}],
        "reactions": [{"primaryid": 1, "pt": "Rash"}, {"primaryid": 9, "pt": "Pain"}],
        "outcomes": [{"primaryid": 1, "outc_cod": code} for code in ("DE", "HO")],
        "indications": [{"primaryid": 1, "indi_drug_seq": seq} for seq in (1, 2, None)],
    }
    inputs = {
        feed: make_staging_df(spark, f"faers_{feed}", *rows)
        for feed, rows in rows_by_feed.items()
    }
    tables = write_entities(faers.SOURCE.entities, inputs, zone)

    assert collect_sorted_rows(tables["patient_final"], "patient_id", "age_yrs") == [
        (2, None)
    ]
    outcomes = collect_sorted_rows(tables["adverse_event"], "case_id", "outcome")
    assert outcomes == [(1, "DE"), (1, "HO"), (2, None)]
    assert collect_sorted_rows(tables["reaction"], "reaction_id", "case_id") == [
        (1, None),
        (2, 1),
    ]
    diagnoses = collect_sorted_rows(tables["diagnosis"], "diagnosis_id", "admin_id")
    assert diagnoses == [(1, None), (2, None), (3, 1)]
    failed_checks_df = audit_entities(faers.SOURCE.entities, tables).filter(
        "NOT passed"
    )
    assert collect_sorted_rows(
        failed_checks_df, "table_name", "check_name", "violations"
    ) == [
        ("administration", "fk_drug_id", 1),
        ("diagnosis", "fk_admin_id", 2),
        ("patient_final", "rows_kept", 1),
        ("reaction", "fk_case_id", 1),
    ]
