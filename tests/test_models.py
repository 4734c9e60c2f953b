"""Test models against exact solutions and holdout data."""

import itertools
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradehouse import Warehouse
from gradehouse.models.clusters import cluster_students
from gradehouse.models.demand import forecast_enrollments
from gradehouse.models.dropout import predict_dropout
from gradehouse.models.effects import difficulty_adjusted_grades
from gradehouse.models.grades import predict_course_failure, predict_grade_points
from gradehouse.models.programs import infer_study_programs
from gradehouse.operators import skew
from gradehouse.plans import predictions
from tests.builders import GRADE_BY_LETTER, collect_sorted, table, make_warehouse
from tests.comparison import connect


def area_under_curve(labels, scores):
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (~labels).sum())


def test_adjusted_grades_match_exact_ridge_solution(spark):
    rng = random.Random(5)
    pairs = [
        pair for pair in itertools.product(range(12), range(8)) if rng.random() < 0.5
    ]
    pairs += [(0, course) for course in range(8, 20)] + [(12, 20)]
    enrollments = [(*pair, 20211, rng.choice(list(GRADE_BY_LETTER))) for pair in pairs]
    enrollments.append((*pairs[0], 20212, "A"))
    incomplete_enrollments = [
        (None, 1, 20211, "A"),
        (1, None, 20211, "A"),
        (13, 1, 20211, None),
    ]

    design = np.zeros((len(enrollments), 13 + 21))
    for row, (student, course, _, _) in enumerate(enrollments):
        design[row, [21 + student, course]] = 1
    points = np.array(
        [float(GRADE_BY_LETTER[enrollment[3]][2]) for enrollment in enrollments]
    )
    centered_points = points - points.mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(34), design.T @ centered_points
    )

    fitted_df = difficulty_adjusted_grades(
        make_warehouse(spark, enrollments + incomplete_enrollments)
    )
    fitted_df = fitted_df.orderBy("kind", "id").toPandas()
    assert list(fitted_df.n_enrollments) == list(design.sum(axis=0))
    assert list(fitted_df.mean_points) == pytest.approx(
        design.T @ points / design.sum(axis=0)
    )
    assert list(fitted_df.adjusted_points) == pytest.approx(
        points.mean() + effects, abs=1e-6
    )


def test_predicted_points_beat_mean_baseline_on_holdout_year(spark, sample_dir):
    result_pdf = predictions.predict_grade_points(spark, sample_dir).toPandas()
    actual = result_pdf.grade_points.astype(float)
    assert result_pdf.enrollment_pk.is_unique
    assert result_pdf.predicted_points.between(0, 4).all()
    assert (
        (result_pdf.predicted_points - actual) ** 2
    ).mean() ** 0.5 < 0.82 * actual.std()


def test_failure_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    result_pdf = predictions.predict_course_failure(spark, sample_dir).toPandas()
    assert result_pdf.risk.between(0, 1).all()
    assert area_under_curve(result_pdf.failed, result_pdf.risk) > 0.85
    assert result_pdf.risk.mean() == pytest.approx(result_pdf.failed.mean(), rel=0.2)


def test_dropout_risk_meets_auc_threshold(spark, sample_dir):
    result_pdf = predictions.predict_student_dropout(spark, sample_dir).toPandas()
    expected = connect(sample_dir).sql("""
        SELECT student_id, NOT bool_or(academic_year = 2023)
        FROM fact_enrollment JOIN dim_student USING (student_sk) JOIN dim_term USING (term_sk)
        WHERE entry_year >= 2020 GROUP BY student_id HAVING bool_or(academic_year = 2022)
        """)
    labels = zip(result_pdf.student_id, result_pdf.dropped_out, strict=True)
    assert sorted(labels) == sorted(expected.fetchall())
    assert result_pdf.risk.between(0, 1).all()
    assert area_under_curve(result_pdf.dropped_out, result_pdf.risk) > 0.8


def test_forecast_beats_previous_year_baseline(spark, sample_dir):
    result_pdf = predictions.forecast_course_enrollment(spark, sample_dir).toPandas()
    expected = connect(sample_dir).sql("""
        SELECT course_id, count(*) FILTER (academic_year = 2022) AS n_previous,
               count(*) FILTER (academic_year = 2023)
        FROM fact_enrollment JOIN dim_course USING (course_sk) JOIN dim_term USING (term_sk)
        GROUP BY course_id HAVING n_previous > 0
        """)
    assert sorted(row[:3] for row in result_pdf.itertuples(index=False)) == sorted(
        expected.fetchall()
    )
    assert (result_pdf.forecast >= 0).all()
    errors = [
        (predicted - result_pdf.n_actual).abs().sum()
        for predicted in (result_pdf.forecast, result_pdf.n_previous)
    ]
    assert errors[0] < 0.9 * errors[1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("predict", "year", "drops_rows"),
    [
        (predict_grade_points, 2023, False),
        (predict_course_failure, 2023, False),
        (predict_dropout, 2022, True),
        (forecast_enrollments, 2023, True),
    ],
)
def test_no_data_leakage_from_holdout_year(
    spark, sample_dir, predict, year, drops_rows
):
    warehouse = Warehouse.read(spark, sample_dir)
    future_term_keys = [
        term.term_sk
        for term in warehouse.dim_term.where("academic_year >= 2023").collect()
    ]
    facts_df = warehouse.fact_enrollment
    is_future = F.col("term_sk").isin(future_term_keys).eqNullSafe(True)
    altered_df = facts_df.withColumns(
        {
            name: F.when(is_future & F.col(name).isNotNull(), value).otherwise(
                F.col(name)
            )
            for name, value in {
                "grade_sk": 7,
                "credits_earned": 0,
                "weighted_points": 0,
            }.items()
        }
    )
    altered_warehouse = replace(
        warehouse,
        fact_enrollment=facts_df.where(~is_future) if drops_rows else altered_df,
    )

    baseline, counterfactual = (
        {row[0]: row[-1] for row in predict(source, year).collect()}
        for source in (warehouse, altered_warehouse)
    )
    assert len(set(baseline.values())) > 1
    assert counterfactual == pytest.approx(baseline, abs=1e-6)


def test_inferred_programs_match_stored_labels(spark, sample_dir):
    result_pdf = predictions.infer_study_program(spark, sample_dir).toPandas()
    labelled_pdf = result_pdf.dropna(subset="study_program")
    assert result_pdf.predicted_program.isin(labelled_pdf.study_program).all()
    assert (labelled_pdf.predicted_program == labelled_pdf.study_program).mean() > 0.85


@pytest.mark.parametrize(
    ("stored", "predicted"),
    [
        (["X", "Y", "Y", None], ["Y", "X", "X", "Y"]),
        (["X", None, None, None], [None, "X", "X", "X"]),
        ([None] * 4, [None] * 4),
    ],
)
def test_program_inference_excludes_students_own_label(spark, stored, predicted):
    enrollments = [
        (0, 1, 20211, "A"),
        (0, 1, 20212, "A"),
        (1, 1, 20211, None),
        (2, 2, 20211, "A"),
    ]
    enrollments += [(3, 3, 20211, "A"), (4, None, 20211, "A")]
    students = [
        (key, f"S{key}", "", 2020, program)
        for key, program in enumerate([*stored, None])
    ]
    dim_student = table(spark, "dim_student", students)
    warehouse = replace(make_warehouse(spark, enrollments), dim_student=dim_student)
    assert [
        row[-1] for row in collect_sorted(infer_study_programs(warehouse))
    ] == predicted


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("salted", [False, True])
def test_infers_minority_program_among_many_larger_programs(spark, monkeypatch, salted):
    if salted:
        monkeypatch.setattr(skew, "MAX_BROADCAST_FILE_BYTES", -1)
    # In each course, eight programs have more students than "Small", but only it covers all three.
    student_specs = [("Small", range(3))] * 2 + [(None, range(3))]
    student_specs += [
        (f"P{course}{n}", [course]) for course in range(3) for n in range(8)
    ] * 3
    enrollments = [
        (key, c, 20211, "A")
        for key, (_, courses) in enumerate(student_specs)
        for c in courses
    ]
    students = [
        (key, f"S{key:03d}", "", 2020, spec[0])
        for key, spec in enumerate(student_specs)
    ]
    dim_student = table(spark, "dim_student", students)
    warehouse = replace(make_warehouse(spark, enrollments), dim_student=dim_student)

    predicted = [row[-1] for row in collect_sorted(infer_study_programs(warehouse))]
    tie_break_programs = [
        f"P{course}{int(n == 0)}" for course in range(3) for n in range(8)
    ]
    assert predicted == ["Small"] * 3 + tie_break_programs * 3


def test_clusters_explain_most_profile_variance(spark, sample_dir):
    clustered_df = predictions.cluster_student_profiles(spark, sample_dir)
    result_pdf = clustered_df.toPandas().set_index("student_id")
    graded_pdf = (
        Warehouse.read(spark, sample_dir).enrollments("grade", "student").toPandas()
    )
    counts = graded_pdf.groupby(["student_id", "grade_sk"]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    assert result_pdf.n_graded.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result_pdf.cluster) == set(range(5))
    residuals = profiles - profiles.groupby(result_pdf.cluster).transform("mean")
    assert (residuals**2).sum().sum() < 0.36 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    enrollments = [
        (n, course, 20211, "AE"[n % 2]) for n in range(4) for course in range(10)
    ]
    clustered_rows = collect_sorted(
        cluster_students(make_warehouse(spark, enrollments))
    )
    first, second, third, fourth = (row[-1] for row in clustered_rows)
    assert first == third != second == fourth


def test_models_handle_empty_training_data(spark):
    cold_start_warehouse = make_warehouse(spark, [(1, 1, 20231, "A")])
    assert (
        0
        < predict_grade_points(cold_start_warehouse, 2023).first().predicted_points
        < 4
    )
    assert predict_course_failure(cold_start_warehouse, 2023).first().risk == 0.5
    assert cluster_students(cold_start_warehouse).isEmpty()
    assert difficulty_adjusted_grades(Warehouse.empty(spark)).isEmpty()
