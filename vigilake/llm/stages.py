"""Resumable execution of corpus pipeline stages, with per-stage row counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilake.llm.documents import read_corpus_table
from vigilake.operators.joins import count_by_key
from vigilake.session import new_run_id
from vigilake.sources.zones import Zone

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    zone: Zone,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Run the stages in order, writing each output to a table in `zone` for the next to read.

    Returns the `documents` table from `data_dir` followed by each stored output, keyed by name.
    Pass the id of an interrupted run to resume from its first incomplete stage.
    """
    run_id, resuming = run_id or new_run_id(), run_id is not None
    docs = read_corpus_table(zone.spark, data_dir, "documents")
    results = {"documents": docs}
    for name, stage in stages:
        output_df = zone.written_by(name, run_id) if resuming else None
        if output_df is None:
            output_df = zone.replace(name, stage(zone.spark, docs, data_dir), run_id)
            resuming = False
            log.info("run %s wrote %s/%s", run_id, zone.path, name)
        docs = results[name] = output_df
    return results


def rows_by_source(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts per `source` (including null), with one column named after each result.

    This reveals a filter that drops an entire small source, which overall totals would hide.
    """
    return count_by_key(results, ["source"])
