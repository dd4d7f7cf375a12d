"""From nested restaurant documents to flat, labeled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.measures import epoch_seconds, label_evaluation

KEPT_GRADES = ("A", "B")
DOC_COLUMNS = ["restaurant_id", "name", "borough", "cuisine"]


def unnest_grades(restaurants: DataFrame) -> DataFrame:
    """One row per element of ``grades``; a null or empty list gives none.

    Columns: restaurant_id, name, borough, cuisine, grade_date, grade, score.
    """
    return restaurants.select(*DOC_COLUMNS, F.inline("grades")).withColumnRenamed(
        "date", "grade_date"
    )


def filter_grades(grades: DataFrame) -> DataFrame:
    """Grades exactly ``A`` or ``B``; case and spaces matter."""
    return grades.where(F.col("grade").isin(*KEPT_GRADES))


def project_reviews(grades: DataFrame) -> DataFrame:
    """Kept grades as review rows: date, evaluation (the grade letter) and
    points (the score), unchanged."""
    return grades.select(
        *DOC_COLUMNS,
        F.col("grade_date").alias("date"),
        F.col("grade").alias("evaluation"),
        F.col("score").alias("points"),
    )


def grade_epoch_seconds(grades: DataFrame) -> DataFrame:
    return grades.select(
        "restaurant_id", "grade_date", epoch_seconds("grade_date").alias("seconds")
    )


def grade_labels(grades: DataFrame) -> DataFrame:
    return grades.select(
        "restaurant_id", "grade", label_evaluation("grade").alias("evaluation")
    )


def graded_reviews(restaurants: DataFrame) -> DataFrame:
    """Reviews from kept grades: date in epoch seconds, evaluation labeled."""
    return filter_grades(unnest_grades(restaurants)).select(
        *DOC_COLUMNS,
        epoch_seconds("grade_date").alias("date"),
        label_evaluation("grade").alias("evaluation"),
        F.col("score").alias("points"),
    )
