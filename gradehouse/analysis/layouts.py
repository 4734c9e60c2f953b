"""Infer regex patterns for transcripts that a known layout cannot parse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.functions.layout import NRP_LAYOUT, Layout
from gradehouse.functions.text import clean_cell, joined
from gradehouse.operators.extraction import (
    COURSE_COLUMNS,
    all_rows,
    evaluate_once,
    extract_records,
    full_text,
)
from gradehouse.operators.skew import lookup_table
from gradehouse.sources.scratch import materialize

# Header in any layout: a label, a long number, a separator and a name.
GENERIC_HEADER_PATTERN = (
    r"(?Um)^([^\n0-9]*\p{L})[^\w]*?([0-9]{7,})\s*([^\w\s]*)\s*([^\n]*)"
)
# Course code: letters, an optional separator and digits.
GENERIC_CODE_PATTERN = r"\A([A-Z]+)([^A-Za-z0-9]?)([0-9]+)\z"
# Term: a year, a separator and a semester code.
GENERIC_TERM_PATTERN = r"([0-9]{4})([^A-Za-z0-9])([A-Za-z]+|[0-9]+)"
# Words before the trailing number on the header line.
WORDS_BEFORE_TOTAL_PATTERN = r"(?U)\b(\p{L}[\p{L}\s]*+)[\s:]*[0-9]+\s*\z"

NEVER_MATCH_PATTERN = "(?!)"


def discover_layouts(
    documents: DataFrame, known_layout: Layout = NRP_LAYOUT
) -> DataFrame:
    """Group documents that yield no records with ``known_layout`` and propose patterns per group.

    Documents are grouped by header label, ID length and the ID, course code and term separators.
    Each proposal is evaluated on its own group: ``n_readable`` and ``n_records`` count the
    documents and records it would parse as a ``Layout``, and ``n_unread_rows`` counts the candidate
    course rows it would still miss. A pattern is null if there is no data to infer it from.

    The code pattern covers every observed length, and ``code_lengths`` gives their frequencies to
    help spot typos. A layout has two semesters, but ``semester_codes`` counts all observed codes.
    """
    parsed_ids = extract_records(documents, known_layout).select("doc_id").distinct()
    unparsed = documents.filter(F.col("error").isNull()).join(
        parsed_ids, "doc_id", "left_anti"
    )
    features = materialize(
        _extract_layout_features(unparsed.select("doc_id", "pages", "error"))
    )

    count_cols = ["code_lengths", "semester_codes"]
    proposals = lookup_table(
        features.groupBy("shape")
        .agg(
            F.count("*").alias("n_documents"),
            F.min("doc_id").alias("example_doc_id"),
            F.sum(F.array_size("course_rows")).alias("n_rows"),
        )
        .join(_infer_code_lengths(features), "shape", "left")
        .join(_infer_name_suffixes(features), "shape", "left")
        .join(_infer_semester_codes(features, known_layout), "shape", "left")
        .select(
            "shape",
            "n_documents",
            "example_doc_id",
            *_propose_patterns(),
            *count_cols,
            "n_rows"
        )
    )
    proposed_layout = Layout(
        header=F.col("header_pattern"),
        name_end=F.coalesce("name_end_pattern", F.lit(NEVER_MATCH_PATTERN)),
        course_code=F.col("code_pattern"),
        term=F.col("term_pattern"),
        semester_codes=(
            F.coalesce("first_semester_code", F.lit("first")),
            F.coalesce("second_semester_code", F.lit("second")),
        ),
        credit_total=NEVER_MATCH_PATTERN,
    )
    docs_with_patterns = features.select("shape", "doc_id", "pages", "error").join(
        proposals, "shape"
    )
    parsed_counts = (
        extract_records(docs_with_patterns, proposed_layout, carry=["shape"])
        .groupBy("shape")
        .agg(
            F.count_distinct("doc_id").alias("n_readable"),
            F.count("*").alias("n_records"),
        )
    )
    evaluated = proposals.join(parsed_counts, "shape", "left").fillna(0)
    n_unparsed_rows = F.col("n_rows") - F.col("n_records")
    return evaluated.withColumn("n_unread_rows", n_unparsed_rows).drop(
        "shape", "n_rows"
    )


def _extract_layout_features(documents: DataFrame) -> DataFrame:
    """Add each document's layout signature (``shape``) and the features used to infer patterns."""

    def extract_group(text: Column, pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group)

    def extract_row_features(cells: Column) -> Column:
        code = clean_cell(F.get(cells, COURSE_COLUMNS.index("course_id")))
        history = clean_cell(F.get(cells, COURSE_COLUMNS.index("history")))
        return F.struct(
            extract_group(code, GENERIC_CODE_PATTERN, 2).alias("code_separator"),
            extract_group(history, GENERIC_TERM_PATTERN, 2).alias("term_separator"),
            F.length(extract_group(code, GENERIC_CODE_PATTERN, 1)).alias("letters"),
            F.length(extract_group(code, GENERIC_CODE_PATTERN, 3)).alias("digits"),
            extract_group(history, GENERIC_TERM_PATTERN, 3).alias("semester_code"),
        )

    course_rows = F.filter(
        F.transform(all_rows(), extract_row_features),
        lambda row: (row["digits"] > 0) & (row["semester_code"] != ""),
    )
    text = F.col("text")
    documents = evaluate_once(documents, text=full_text(), course_rows=course_rows)
    # If a majority of rows share the same separators, the median row is one of them.
    median_row = F.get(
        F.array_sort("course_rows"), (F.array_size("course_rows") / 2).cast("int")
    )
    shape = F.struct(
        F.regexp_extract_all(
            extract_group(text, GENERIC_HEADER_PATTERN, 1), F.lit(r"(?U)\w+|\S"), 0
        ).alias("label"),
        F.length(extract_group(text, GENERIC_HEADER_PATTERN, 2)).alias("id_length"),
        extract_group(text, GENERIC_HEADER_PATTERN, 3).alias("id_separator"),
        median_row["code_separator"].alias("code_separator"),
        median_row["term_separator"].alias("term_separator"),
    )
    trailing_text = extract_group(
        extract_group(text, GENERIC_HEADER_PATTERN, 4), WORDS_BEFORE_TOTAL_PATTERN, 1
    )
    trailing_words = F.regexp_extract_all(trailing_text, F.lit(r"\p{L}+"), 0)
    return documents.withColumns(
        {"shape": shape, "closing_words": trailing_words}
    ).drop("text")


def _infer_code_lengths(features: DataFrame) -> DataFrame:
    """Infer regex quantifiers for the letters and digits in each shape's course codes."""

    def build_quantifier(length_col: str) -> Column:
        bounds = F.array(F.min(length_col), F.max(length_col))
        return joined(
            "{", F.array_join(F.array_distinct(bounds).cast("array<string>"), ","), "}"
        )

    return (
        features.select("shape", F.inline("course_rows"))
        .groupBy("shape", "letters", "digits")
        .count()
        .groupBy("shape")
        .agg(
            build_quantifier("letters").alias("letter_repeats"),
            build_quantifier("digits").alias("digit_repeats"),
            _count_values("letters", "digits").alias("code_lengths"),
        )
    )


def _count_values(*columns: str) -> Column:
    """Aggregate the values of ``columns`` and their counts into a sorted array of structs."""
    return F.sort_array(
        F.collect_list(F.struct(*columns, F.col("count").alias("n_rows")))
    )


def _infer_name_suffixes(features: DataFrame) -> DataFrame:
    """Infer the words that follow the student name for each shape.

    Names vary between documents but the credit total's label does not, so pick the most frequent
    suffix, breaking ties by greatest length. If no suffix is shared, use only one word.
    """
    words = F.col("closing_words")
    suffixes = F.transform(
        words, lambda _, start: F.slice(words, start + 1, F.size(words))
    )
    grouped = features.select("shape", F.explode(suffixes).alias("ending")).groupBy(
        "shape", "ending"
    )
    length_score = F.when(F.col("count") > 1, F.size("ending")).otherwise(
        -F.size("ending")
    )
    best_suffix = F.max_by("ending", F.struct("count", length_score, "ending"))
    return grouped.count().groupBy("shape").agg(best_suffix.alias("name_ending"))


def _infer_semester_codes(features: DataFrame, known_layout: Layout) -> DataFrame:
    """Count each shape's semester codes and select the two most frequent.

    The selected codes are ordered by position in ``known_layout``, then lexicographically.
    """
    code = F.col("code")
    frequency_window = Window.partitionBy("shape").orderBy(F.desc("count"), code)
    known_position = F.array_position(
        F.array(*map(F.lit, known_layout.semester_codes)), code
    )
    selected_code = F.when(F.col("place") <= 2, F.struct(known_position, code))
    return (
        features.select("shape", F.explode("course_rows.semester_code").alias("code"))
        .groupBy("shape", "code")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(selected_code))["code"].alias("codes"),
            _count_values("code").alias("semester_codes"),
        )
    )


def _propose_patterns() -> list[Column]:
    """Build the proposed regex pattern columns from a shape's aggregated features."""

    def escape_regex(text: Column) -> Column:
        return F.regexp_replace(text, r"([\\.^$|?*+()\[\]{}])", r"\\$1")

    shape = F.col("shape")
    header_pattern = joined(
        F.array_join(F.transform(shape["label"], escape_regex), r"\s*"),
        r"\W*?([0-9]{",
        F.nullif(shape["id_length"], F.lit(0)).cast("string"),
        r"})\s*",
        escape_regex(shape["id_separator"]),
        r"\s*([^\n]+)",
    )
    code_pattern = joined(
        "[A-Z]",
        F.col("letter_repeats"),
        escape_regex(shape["code_separator"]),
        "[0-9]",
        F.col("digit_repeats"),
    )
    # If one code is a prefix of the other (e.g. I and II), the longer one must be tried first.
    semester_pattern = F.array_join(F.sort_array("codes", asc=False), "|")
    term_pattern = joined(
        "([0-9]{4})", escape_regex(shape["term_separator"]), "(", semester_pattern, ")"
    )
    return [
        header_pattern.alias("header_pattern"),
        joined(r"\b", F.array_join("name_ending", r"\s+"), r"\b").alias(
            "name_end_pattern"
        ),
        code_pattern.alias("code_pattern"),
        term_pattern.alias("term_pattern"),
        F.get("codes", 0).alias("first_semester_code"),
        F.get("codes", 1).alias("second_semester_code"),
    ]
