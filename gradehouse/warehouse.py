"""Star schema with an enrollment fact table and four dimension tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gradehouse import schemas
from gradehouse.operators.skew import broadcast_if_small, join_skewed, lookup_table
from gradehouse.sources.snapshots import Snapshot, SnapshotStore
from gradehouse.sources.tables import local_table, read_table

GradeScale = Sequence[tuple[str, Decimal, bool]]

# Each entry holds the letter grade, its grade points and whether it is a passing grade.
STANDARD_SCALE: GradeScale = (
    ("A", Decimal("4.00"), True),
    ("AB", Decimal("3.50"), True),
    ("B", Decimal("3.00"), True),
    ("BC", Decimal("2.50"), True),
    ("C", Decimal("2.00"), True),
    ("D", Decimal("1.00"), True),
    ("E", Decimal("0.00"), False),
)


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as lazy DataFrames, independent of how they are stored."""

    dim_student: DataFrame
    dim_course: DataFrame
    dim_term: DataFrame
    dim_grade: DataFrame
    fact_enrollment: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, scale: GradeScale = STANDARD_SCALE
    ) -> Warehouse:
        """Create a warehouse with only the grade scale, using sequential surrogate keys from 1."""
        rows = {
            "dim_grade": [
                (grade_sk, *grade) for grade_sk, grade in enumerate(scale, start=1)
            ]
        }
        tables = schemas.WAREHOUSE_TABLES.items()
        return cls(
            *(local_table(spark, rows.get(name, []), schema) for name, schema in tables)
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Read the current snapshot in ``data_dir``, falling back to ``NAME.parquet`` tables."""
        snapshot = SnapshotStore(spark, data_dir).current()
        if snapshot.version:
            return cls.from_snapshot(snapshot)
        return cls(
            *(read_table(spark, data_dir, name) for name in schemas.WAREHOUSE_TABLES)
        )

    @classmethod
    def from_snapshot(
        cls, snapshot: Snapshot, default: Warehouse | None = None
    ) -> Warehouse:
        """Load a snapshot's warehouse, or return ``default`` (if given) when it has none yet."""
        if default and "fact_enrollment" not in snapshot.tables:
            return default
        tables = schemas.WAREHOUSE_TABLES.items()
        return cls(*(snapshot.read(name, schema) for name, schema in tables))

    @property
    def spark(self) -> SparkSession:
        return self.fact_enrollment.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables by name, dimensions first."""
        return {name: getattr(self, name) for name in schemas.WAREHOUSE_TABLES}

    def describe(
        self, df: DataFrame, *dimensions: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``dimensions`` (student, course, term, grade) on their surrogate keys.

        An inner join drops rows with a null or unmatched key; ``how="left"`` keeps them. Term and
        grade are broadcast because a shuffle on their low-cardinality keys would use only a few
        tasks. A course taken by every student is a hot key, so the course join is salted for
        student-level data. Each student has comparatively few rows, so that join is left to
        adaptive query execution.
        """
        for dimension in dimensions:
            dim_df = getattr(self, f"dim_{dimension}")
            join_key = f"{dimension}_sk"
            if dimension in ("term", "grade"):
                df = df.join(broadcast_if_small(dim_df), join_key, how)
            elif dimension == "course" and "student_sk" in df.columns:
                df = join_skewed(df, dim_df, join_key, how)
            else:
                df = df.join(dim_df, join_key, how)
        return df

    def enrollments(self, *dimensions: str, how: str = "inner") -> DataFrame:
        """Join the fact table to ``dimensions`` in the given order.

        List term and grade last, unless they filter rows, to avoid shuffling their columns.
        """
        return self.describe(self.fact_enrollment, *dimensions, how=how)

    def of_students(self, ids_df: DataFrame) -> Warehouse:
        """Filter the warehouse to the students whose ``student_id`` appears in ``ids_df``.

        The fact table is filtered up front to keep other students' rows out of downstream joins.
        """
        students_df = self.dim_student.join(
            ids_df.select("student_id").distinct(), "student_id"
        )
        keys_df = lookup_table(students_df.select("student_sk"))
        return replace(
            self,
            dim_student=self.dim_student.join(keys_df, "student_sk", "left_semi"),
            fact_enrollment=self.fact_enrollment.join(
                keys_df, "student_sk", "left_semi"
            ),
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL against the five tables, binding ``:name`` markers to values in ``parameters``.

        Each table is registered as a temporary view, replacing any existing view of the same name.
        """
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement, args=dict(parameters or {}))
