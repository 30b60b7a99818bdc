"""Test that the pipeline drops injected bad documents and packs the rest. Texts are synthetic."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpora import SYLLABLES, generate_text
from tests.plans import assert_scalable, recorded_plans
from tests.tables import frame, collect_sorted_rows
from vigilake.sources.zones import Zone

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, score string, quality long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        frame(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(random.Random(1), 30)
    languages = dict(enumerate([*SYLLABLES] * 30))
    texts = {n: generate_text(rng, 80, name) for n, name in languages.items()} | {
        90: generate_text(rng, 9000)
    }
    rejects_by_stage = [
        {100: None, 101: "", 102: "123 456"},
        {n: generate_text(rng, 60).replace(" ", "### ") for n in range(200, 230)},
        {300: texts[0].upper(), 301: texts[90] + " ka"},
        {400: f"{generate_text(rng, 100)} {benchmark_text}"},
    ]
    all_texts = texts | {
        n: text for rejects in rejects_by_stage for n, text in rejects.items()
    }
    rows = [
        (n, t, languages.get(n), [None, "a"][n % 2], "own", 7)
        for n, t in all_texts.items()
    ]
    labels = [(n, int(n < 200)) for n in [*range(60), *range(200, 220)]] + [(60, None)]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[1]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    with recorded_plans() as plans:
        corpus_pipeline.main(["--data", folder, "--output", f"{folder}/output"])
    assert_scalable(plans)

    output = Zone(spark, f"{folder}/output")
    assert (
        sum(row.documents for row in output.read("rows_by_source").collect())
        == len(rows) + 1
    )
    for (name, _), rejects in zip(corpus_pipeline.STAGES, rejects_by_stage):
        docs = output.read(name)
        rows = [row for row in rows if row[0] not in rejects]
        assert set(collect_sorted_rows(docs)) == set(rows), name
    token_counts = output.read("best_fit_packing").groupBy("doc_id").sum("n_tokens")
    assert docs.count() == len(texts)
    assert dict(collect_sorted_rows(token_counts)) == {
        n: len(text.split()) + 1 for n, text in texts.items()
    }


def test_drops_unknown_language_from_bilingual_corpus(spark, tmp_path):
    rng = random.Random(0)
    labeled_rows = [
        (generate_text(rng, 30, name), name) for name in ["north", "south"] * 30
    ]
    docs = frame(
        spark,
        "text string, lang string",
        [*labeled_rows, (generate_text(rng, 30, "east"), None)],
    )
    filtered_docs = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert set(collect_sorted_rows(filtered_docs)) == set(labeled_rows)


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
