"""The end-to-end batch job: read the exports, validate, enrich and publish."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillworks.functions.measures import money_total
from tillworks.plans.batch.fact import (
    FACT_OUTPUT,
    FactFormat,
    build_fact,
    with_derived_columns,
    write_fact,
)
from tillworks.plans.batch.ingest import ingest
from tillworks.plans.batch.reports import REPORTS, write_report
from tillworks.plans.batch.summary import SUMMARY_OUTPUT, write_summary
from tillworks.plans.batch.totals import SharedTotals
from tillworks.plans.quality.validation import validation_summary
from tillworks.schema import MONEY_TOTAL_TYPE
from tillworks.session import run_concurrently
from tillworks.sources.export_files import read_records
from tillworks.sources.order_csv import CLEANING_DIALECT, CsvDialect
from tillworks.sources.published import publication
from tillworks.sources.workspace import staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlRun:
    """A run's six outputs as read back from storage, its validation summary, and its quarantine counts by reason."""

    outputs: dict[str, DataFrame]
    validation: dict[str, int | str]
    fault_counts: dict[str, int]

    def control_totals(self) -> DataFrame:
        """Return the row count, revenue and profit of each output, for reconciling a run with its source."""
        output_totals = [
            df.select(
                lit(name).alias("output"),
                count("*").alias("row_count"),
                *(
                    money_total(
                        df[measure if name == FACT_OUTPUT else f"total_{measure}"].cast(
                            MONEY_TOTAL_TYPE
                        )
                    )
                    for measure in ("revenue", "profit")
                ),
            )
            for name, df in self.outputs.items()
        ]
        return reduce(DataFrame.union, output_totals).toDF(
            "output", "row_count", "total_revenue", "total_profit"
        )


def run_etl(
    spark: SparkSession,
    input_location: str,
    output_folder: str,
    *,
    strict: bool = False,
    dialect: CsvDialect = CLEANING_DIALECT,
    fact_format: FactFormat = "csv",
) -> EtlRun:
    """Publish the fact table, the four reports and the summary from the exports at ``input_location``.

    The location is a CSV file, a folder or glob of CSV files, or an archive table. ``output_folder`` is created
    if needed, and every run, including a rerun after an interruption, overwrites all six outputs. Unreadable
    records are quarantined there; with ``strict`` they fail the job before any output is overwritten. Anomalous
    lines are flagged and kept. If a run is only partially published, readers reject all of its outputs.
    """
    with staging(spark, "etl") as stage:
        records = read_records(spark, input_location, dialect)
        ingested = ingest(records, output_folder, stage, dialect=dialect, strict=strict)
        lines = ingested.lines
        enriched_df = with_derived_columns(ingested.lines)
        build_tasks = {
            "fact": partial(build_fact, lines),
            "totals": partial(SharedTotals, enriched_df, stage),
        }
        fact, totals = run_concurrently(spark, build_tasks).values()
        output_tasks = {
            FACT_OUTPUT: partial(write_fact, fact, output_folder, fact_format),
            **{
                name: partial(write_report, totals, output_folder, name)
                for name in REPORTS
            },
            SUMMARY_OUTPUT: partial(write_summary, totals, output_folder),
            "validation": lambda: validation_summary(lines, totals.patterns)
            .first()
            .asDict(),
        }
        with publication(spark, output_folder):
            results = run_concurrently(spark, output_tasks)
    validation = results.pop("validation")
    log.info("Validation: %s", validation)
    return EtlRun(results, validation, ingested.fault_counts)
