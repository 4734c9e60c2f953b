"""Identify course codes that refer to the same course after code or name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.functions.text import fold
from gradehouse.operators.components import connected_components
from gradehouse.operators.skew import lookup_table
from gradehouse.sources.scratch import materialize


def group_equivalent_courses(course_names: DataFrame) -> DataFrame:
    """Group ``course_id`` values into connected components linked by a shared ``course_name``.

    Name matching ignores case and accents, and empty names never match. Each group's ID is its
    smallest course code.
    """
    normalized = materialize(
        course_names.select("course_id", "course_name")
        .distinct()
        .select("course_id", fold("course_name").alias("name"))
    )
    # Link each code to the smallest code with the same name to avoid generating all pairs.
    min_codes = (
        normalized.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("course_id").alias("b"))
    )
    edges = normalized.join(lookup_table(min_codes), "name").select(
        F.col("course_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "course_id")
    members = materialize(
        normalized.select("course_id")
        .distinct()
        .join(components, "course_id", "left")
        .withColumn("component", F.coalesce("component", "course_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("course_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(lookup_table(groups), "component").drop("component")
