"""Shared job helpers for skipping completed stages on restart and for writing and logging reports."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from nightrate.session import map_concurrently
from nightrate.sources import storage
from nightrate.sources.tables import TableFolder

log = logging.getLogger("nightrate")

LOGGED_ROWS = 20


def run_once(out: TableFolder, name: str, stage: Callable[[], object]) -> None:
    """Run `stage` unless its completion marker already exists in `out`. Stages must be idempotent."""
    marker_path = storage.join_path(out.root, "_finished_stages", name)
    if storage.exists(out.spark, marker_path):
        log.info("Stage %s has finished before and is skipped.", name)
        return
    log.info("Stage %s starts.", name)
    stage()
    storage.touch(out.spark, marker_path)


def run_each_once(
    out: TableFolder,
    stages: Mapping[str, Callable[[], object]],
    side_by_side: bool = True,
) -> None:
    """Call `run_once` for each independent stage, concurrently if `side_by_side` is true.

    When run sequentially, only one stage holds scratch tables at a time.
    """
    if side_by_side:
        map_concurrently(
            out.spark, lambda name: run_once(out, name, stages[name]), stages
        )
    else:
        for name, stage in stages.items():
            run_once(out, name, stage)


def write_report(out: TableFolder, name: str, df: DataFrame) -> DataFrame:
    """Write a report table, log its first rows and return it."""
    report_df = out.write(name, df)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s (%s)\n%s",
            name,
            out.path(name),
            report_df.limit(LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return report_df
