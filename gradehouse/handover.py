"""Plain-file exports at a stable path, for consumers that do not read snapshot stores."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.analysis.rankings import gpa_report
from gradehouse.analysis.transcripts import all_transcripts
from gradehouse.concurrency import map_concurrently
from gradehouse.ingest import Reports
from gradehouse.sources.places import write_and_swap
from gradehouse.warehouse import Warehouse

REPORT_NAMES = ("gpa", "failure", "transcript")

# Escape sequences for characters that would break a TSV line.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def export_transcripts(warehouse: Warehouse, target: str) -> DataFrame:
    """Overwrite ``target/transcripts`` with Parquet partitioned by entry year and read it back."""
    transcripts = all_transcripts(warehouse)
    writer = transcripts.write.partitionBy("entry_year")
    path = write_and_swap(warehouse.spark, target, "transcripts", writer.parquet)
    return (
        warehouse.spark.read.schema(transcripts.schema)
        .parquet(path)
        .select(transcripts.columns)
    )


def write_reports(reports: Reports, target: str) -> str:
    """Overwrite ``target/reports`` with the three full reports and return that path.

    Each report is a subfolder of text files. Read in filename order, rows are sorted by position.
    """
    report_dfs = (
        gpa_report(reports.gpa_ranking),
        reports.failure_rates.drop("failure_rate"),
        reports.top_transcript,
    )

    def write(path: str) -> None:
        map_concurrently(
            lambda name, df: to_tsv_lines(df).write.text(f"{path}/{name}"),
            dict(zip(REPORT_NAMES, report_dfs, strict=True)),
        )

    return write_and_swap(reports.gpa_ranking.sparkSession, target, "reports", write)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_reports`` into ``report``, ``position`` and ``cells`` columns."""
    fields = F.split("value", "\t")
    report_dfs = (
        spark.read.text(f"{path}/{name}").select(
            F.lit(name).alias("report"),
            fields[0].cast("long").alias("position"),
            F.transform(F.slice(fields, 2, F.size(fields)), _unescape).alias("cells"),
        )
        for name in REPORT_NAMES
    )
    return functools.reduce(DataFrame.union, report_dfs)


def to_tsv_lines(report: DataFrame) -> DataFrame:
    """Serialize a report as backslash-escaped TSV lines, ordered by ``position``."""
    cells = (_escape(F.col(name).cast("string")) for name in report.columns)
    return report.orderBy("position").select(F.concat_ws("\t", *cells).alias("line"))


def _escape(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        for character, escape in _ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_part), "\\")
