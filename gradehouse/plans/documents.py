"""Jobs that decode transcripts and extract their course records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.analysis.layouts import discover_layouts
from gradehouse.functions.layout import LAYOUTS, NIM_LAYOUT, NRP_LAYOUT, Layout
from gradehouse.ingest import DECODED_DOCUMENTS
from gradehouse.operators import extraction
from gradehouse.operators.profiles import summarize_decoding
from gradehouse.operators.validation import expected_status
from gradehouse.sources.decoders import Decoder, decode_any, decode_files
from gradehouse.sources.folders import (
    build_file_manifest,
    select_packed_transcripts,
    read_folder,
)
from gradehouse.sources.scratch import scratch_table
from gradehouse.sources.snapshots import open_store
from gradehouse.sources.tables import read_table


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, size and checksum of each file that would be ingested from a drop folder."""
    return build_file_manifest(read_folder(spark, folder))


def decode_folder(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    decoder: Decoder = decode_any,
) -> DataFrame:
    """Decode a drop folder, write each transcript's pages or error, and return a summary."""
    documents = decode_files(read_folder(spark, folder), decoder)
    snapshot = open_store(spark, target).publish({DECODED_DOCUMENTS: documents})
    return summarize_decoding(snapshot.read(DECODED_DOCUMENTS))


def decode_pdf_transcripts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode the drop folder files in the ``transcript_files`` table and summarize readable ones.

    PDFs and JSON exports may be mixed. Readable files are written to ``decoded_documents``. The rest
    are quarantined in ``corrupt_files`` with their error and raw bytes, for inspection or return to
    the sender.
    """
    files = select_packed_transcripts(read_table(spark, data_dir, "transcript_files"))
    decoded_df = scratch_table(
        decode_files(files, decode_any, keep_corrupt_content=True)
    )
    is_corrupt = F.col("error").isNotNull()
    tables = {
        DECODED_DOCUMENTS: decoded_df.filter(~is_corrupt).drop("content"),
        "corrupt_files": decoded_df.filter(is_corrupt).drop("pages"),
    }
    readable_df = open_store(spark, target).publish(tables).read(DECODED_DOCUMENTS)
    return summarize_decoding(readable_df).drop("failed", "error")


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each decoded transcript."""
    return extraction.extract_document_text(_read_documents(spark, data_dir))


def table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all page tables into numbered rows of cleaned cells."""
    return extraction.extract_table_rows(_read_documents(spark, data_dir))


def student_headers(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Extract each transcript's student header, to detect files with zero or multiple students."""
    return extraction.extract_student_headers(_read_documents(spark, data_dir), layout)


def extract_records(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Extract cleaned course records from all transcripts."""
    return extraction.extract_records(_read_documents(spark, data_dir), layout)


def extract_records_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract course records from transcripts that use the NIM layout."""
    return extract_records(spark, data_dir, NIM_LAYOUT)


def extract_records_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract course records from a batch with both layouts, tagging each with its layout name."""
    return extraction.extract_mixed_layouts(_read_documents(spark, data_dir), LAYOUTS)


def dropped_course_rows(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Return the table rows dropped during extraction, with the reason for each."""
    return extraction.find_dropped_rows(_read_documents(spark, data_dir), layout)


def listed_attempts(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Extract every course attempt from the history cells. A load keeps only the first in each."""
    return extraction.extract_attempts(_read_documents(spark, data_dir), layout)


def reconcile_declared_credits(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Compare extracted and declared credit totals to detect missing or extra transcript rows."""
    return extraction.reconcile_declared_credits(
        _read_documents(spark, data_dir), layout
    )


def ingest_status(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Return each transcript's expected status: decoding error, no data, rejected or loaded."""
    dim_grade = read_table(spark, data_dir, "dim_grade")
    return expected_status(_read_documents(spark, data_dir), dim_grade, layout)


def discover_transcript_layouts(
    spark: SparkSession, data_dir: str, layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Infer the layouts of transcripts that yield no records, with validated patterns for each."""
    return discover_layouts(_read_documents(spark, data_dir), layout)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_documents").drop("received_at")
