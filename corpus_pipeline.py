"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing
the corpus tables. The four filter stages return unmodified rows with the input schema, and every
stage accepts an empty DataFrame.

    python corpus_pipeline.py --data /data/corpus --output /results/corpus
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.decontamination import drop_contaminated
from vigilake.llm.documents import read_corpus_table, word_token_count
from vigilake.llm.language import fit_language_identifier, identify_languages
from vigilake.llm.packing import pack_documents
from vigilake.llm.quality import fit_quality_classifier, score_quality
from vigilake.llm.simhash import drop_near_duplicates
from vigilake.llm.stages import rows_by_source, run_stages
from vigilake.session import build_session, new_run_id
from vigilake.sources.zones import Zone


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `docs` and drop texts clearly outside the labeled languages.

    Null texts and texts without letters are also dropped. A null `lang` only excludes a row
    from training.
    """
    predictions = identify_languages(
        _nest_document(docs), fit_language_identifier(docs)
    )
    return predictions.filter("NOT rejected").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels` and drop low-quality texts; keep all if none are labeled."""
    labels = read_corpus_table(spark, sf_dir, "labels").select("doc_id", "quality")
    classifier = fit_quality_classifier(
        docs.select("doc_id", "text").join(labels, "doc_id")
    )
    return (
        score_quality(_nest_document(docs), classifier)
        .filter("predicted = 1")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with `benchmark` passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a packing plan for each document's word tokens and end token.

    Identical texts never share a sequence.
    """
    packing_columns = {
        "n_tokens": word_token_count("text"),
        "cluster": F.xxhash64("text"),
    }
    return pack_documents(docs.withColumns(packing_columns))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    *_, plan = run_stages(STAGES, sf_dir, Zone.scratch(spark, "corpus")).values()
    return plan


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, writing stage outputs and per-source row counts to `--output`."""
    parser = argparse.ArgumentParser(
        description="Filter a text corpus and plan its sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per stage"
    )
    parser.add_argument(
        "--resume", metavar="RUN_ID", help="keep the stages that this run finished"
    )
    args = parser.parse_args(argv)
    run_id = args.resume or new_run_id()
    print(f"run {run_id}", flush=True)
    zone = Zone(build_session(), args.output)
    results = run_stages(STAGES, args.data, zone, run_id)
    source_counts = zone.replace("rows_by_source", rows_by_source(results), run_id)
    source_counts.select(
        [F.zeroifnull(F.sum(name)).alias(name) for name in results]
    ).show()


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct so added columns cannot overwrite the originals."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
