"""The line-list coverage audit kept current from a stream of case rows.

Per-country counts are a streaming aggregate whose state lives in the
checkpoint, so a stopped job resumes without counting a file twice.  Each
micro-batch writes the complete per-country summary (one row per country);
the audit joins that summary to the latest official totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daypanel.operators import clean
from daypanel.plans import cases
from daypanel.session import run_folder
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table
from daypanel.streaming.sources import run_available, stream_files, stream_table


def case_coverage_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    workdir: str | None = None,
    as_of: dt.date = cases.AS_OF,
    max_files: int | None = None,
) -> DataFrame:
    """Run (or resume) the stream over the line list and return the current audit table.

    ``source`` is a folder of line-list Parquet files; by default the stored
    table under ``folder``.  ``workdir`` holds the checkpoint, the summary and
    the audit; reuse it to resume.
    """
    work = workdir or run_folder(spark, "case-coverage-stream")
    raw_schema = read_table(spark, folder, "case_line_list").schema
    rows = stream_files(spark, source, raw_schema, max_files) if source else stream_table(spark, folder, "case_line_list", max_files)
    summary = cases.country_summary(clean.line_list(rows))
    summary_path = f"{work}/summary"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete output mode: the batch is the whole per-country state, so a
        # replayed batch rewrites the same summary.
        write_table(batch, summary_path)

    run_available(summary.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint")
    current = spark.read.parquet(summary_path)
    audit = cases.coverage_from_summary(current, clean.official_totals(read_table(spark, folder, "official_totals")), as_of)
    write_table(audit, f"{work}/audit")
    return spark.read.schema(audit.schema).parquet(f"{work}/audit")
