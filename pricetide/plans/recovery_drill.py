"""Simulate crashes during the warehouse load to verify recovery on real storage."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df
from pricetide.plans.warehouse import load_warehouse
from pricetide.quality.constraints import count_table_rows
from pricetide.schema import DIM_PRODUCT, FACT, STAR_SCHEMA
from pricetide.sources.store import TableStore

logger = logging.getLogger(__name__)


class _SimulatedCrash(BaseException):
    """An exception that bypasses transaction cleanup, as a process crash would."""


class _FactCrashStore(TableStore):
    """A store that crashes after a partial write of the fact table."""

    def write_files(
        self, name: str, rows: DataFrame, *args: object, **options: str
    ) -> None:
        if name == FACT.name:
            super().write_files(
                name, rows.where(F.month("date_key") <= 6), *args, **options
            )
            raise _SimulatedCrash
        super().write_files(name, rows, *args, **options)


class _DimensionCrashStore(TableStore):
    """A store that crashes after writing the changed products but no other dimension."""

    def write_files(
        self, name: str, rows: DataFrame, *args: object, **options: str
    ) -> None:
        if name == DIM_PRODUCT.name:
            super().write_files(name, rows, *args, **options)
        raise _SimulatedCrash


ATTEMPTS = {
    "stopped_in_dimensions": _DimensionCrashStore,
    "stopped_in_fact": _FactCrashStore,
    "finished": TableStore,
    "repeated": TableStore,
}


def simulate_crash_recovery(
    source: DataFrame, root: str, run_time: datetime | None = None
) -> DataFrame:
    """Run the load four times, crashing twice, and report committed row counts after each attempt.

    Every attempt reopens the warehouse at `root`, as a restarted process would. The warehouse
    ends up reloaded from `source`, so run this against a copy.
    """
    spark = source.sparkSession
    report = []
    for phase, store_cls in ATTEMPTS.items():
        try:
            load_warehouse(source, store_cls(spark, root), run_time)
        except _SimulatedCrash:
            logger.info("rehearsed crash: %s", phase)
        counts = count_table_rows(
            TableStore(spark, root).snapshot(), STAR_SCHEMA
        ).collect()
        report += [(phase, *table_count) for table_count in counts]
    return create_literal_df(
        spark, report, "phase string, table_name string, row_count long"
    )
