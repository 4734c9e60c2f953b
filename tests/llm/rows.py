"""Test data builders and helpers for the corpus operators. All content is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradehouse.sources.tables import local_table

# Names of the operators' intermediate and output columns, used to test for name collisions.
CLASHING_COLUMNS = """
    row key digest keep_id kept fingerprint component shard draw count content spans score guess id
    label _lane rank position ids vector a.b
"""

WORDS = {
    "en": "the of and to in that was with this they which would there think through weather",
    "de": "der die und nicht sich auch für über schön zwischen durch möglich straße wirklich",
    "fr": "le les des est été très être même déjà français beaucoup aujourd château où",
}


def table(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    return local_table(spark, rows, StructType.fromDDL(schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_COLUMNS`` that is not already in ``df``."""
    new_columns = {
        name: F.lit("mine")
        for name in CLASHING_COLUMNS.split()
        if name not in df.columns
    }
    return df.withColumns(new_columns)


def random_text(seed: int, n_words: int = 60, language: str = "en") -> str:
    """Generate a string of random words in the given language."""
    return " ".join(random.Random(seed).choices(WORDS[language].split(), k=n_words))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
