"""CLI entry point. Run ``python -m gradehouse`` or pass this file to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradehouse import handover, ingest
from gradehouse.functions.layout import LAYOUTS
from gradehouse.plans import (
    audits,
    documents,
    loading,
    predictions,
    publishing,
    reports,
    streams,
    trends,
)
from gradehouse.session import build_session
from gradehouse.sources.snapshots import SnapshotStore

PREVIEW_ROWS = 20


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions that take a ``data_dir``, keyed by name."""
    modules = (
        documents,
        loading,
        publishing,
        reports,
        trends,
        audits,
        streams,
        predictions,
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gradehouse")
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "ingest", help="load a folder of transcripts, write reports"
    )
    subparser.add_argument("folder")
    subparser.add_argument("store")
    subparser.add_argument(
        "--target", help="where to put the folder of reports; else in the store"
    )
    subparser.add_argument("--layout", choices=LAYOUTS, default="nrp")
    subparser.add_argument(
        "--replace-grades", action="store_true", help="let corrections regrade"
    )
    subparser.set_defaults(command=_ingest)

    subparser = subparsers.add_parser(
        "reset", help="start an empty warehouse in a store"
    )
    subparser.add_argument("store")
    subparser.set_defaults(command=_reset)

    subparser = subparsers.add_parser(
        "transcript", help="print one student's whole transcript"
    )
    subparser.add_argument("store")
    subparser.add_argument("student_id")
    subparser.set_defaults(command=_transcript)

    subparser = subparsers.add_parser(
        "superseded", help="list what a store's last version can spare"
    )
    subparser.add_argument("store")
    subparser.set_defaults(command=_superseded)

    subparser = subparsers.add_parser("run", help="run any job")
    subparser.add_argument("job", choices=sorted(get_jobs()), metavar="job")
    subparser.add_argument("data_dir", help="a folder of tables, or a store")
    subparser.add_argument(
        "--target", help="the store or folder that a writing job needs"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    subparser.set_defaults(command=_run)
    return parser


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    results = ingest.ingest_folder(
        spark,
        options.folder,
        options.store,
        layout=LAYOUTS[options.layout],
        replace_grades=options.replace_grades,
    )
    report_dir = handover.write_reports(results, options.target or options.store)
    statuses = (
        SnapshotStore(spark, options.store).current().read(ingest.DOCUMENT_STATUS)
    )
    statuses.groupBy("status").count().show()
    for report in (results.gpa_ranking, results.failure_rates, results.top_transcript):
        _preview(report, f"all are in {report_dir}")


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest.reset_warehouse(SnapshotStore(spark, options.store))


def _transcript(spark: SparkSession, options: argparse.Namespace) -> None:
    transcript = reports.student_transcript(spark, options.store, options.student_id)
    print(*transcript.columns, sep="\t")
    for (line,) in handover.to_tsv_lines(transcript).toLocalIterator():
        print(line)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    store = SnapshotStore(spark, options.store)
    for name in store.superseded():
        print(f"{store.root}/{name}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_jobs()[options.job]
    target_kwargs = {"target": options.target} if options.target else {}
    requires_target = "target" in inspect.signature(job).parameters
    if requires_target and not target_kwargs:
        raise SystemExit(
            f"{options.job} writes tables or files, so it needs a --target"
        )
    if target_kwargs and not requires_target:
        raise SystemExit(f"{options.job} writes nothing, so it takes no --target")
    result = job(spark, options.data_dir, **target_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _preview(result, "--output writes all")


def _preview(df: DataFrame, note: str) -> None:
    print(f"A preview of up to {PREVIEW_ROWS} rows; {note}")
    df.show(PREVIEW_ROWS, truncate=False)


if __name__ == "__main__":
    main()
