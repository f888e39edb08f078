"""Test estimates and models against exact values, brute-force results and held-out readings."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from heatgrade import Edition
from heatgrade.campaign import (
    approx_units_covered,
    attention_flag_model,
    equipment_thermal_clusters,
    expected_temperature_model,
    next_visit_defect_risk,
)
from heatgrade.crosscheck import load_statements
from heatgrade.plans.models import attention_flag
from heatgrade.plans.models.regressions import heating_law_fit
from heatgrade.sources.schemas import SCHEMAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_by_key, query, collect_tuples

CUTOFF = datetime(2026, 4, 1)

PLAUSIBLE_LOAD_FILTER = (
    "measured_current > 0 AND nominal_current > 0 AND 2 * drawn <= 3 * rated"
)


def select(data_dir, template):
    """Run a SQL template, expanding each `{name}` to the cross-check statement of that name."""
    return query(
        data_dir,
        template.format_map({n: f"({sql})" for n, sql in load_statements().items()}),
    )


def area_under_roc(predictions, label_col, score_col):
    labelled_pdf = predictions.select([label_col, score_col]).to_pandas().dropna()
    is_positive = labelled_pdf[label_col].astype(bool)
    mean_rank = labelled_pdf[score_col].rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_heating_law_fit_recovers_coefficients_and_skips_constant_load(spark, source):
    def make_steps(defect_type, readings):
        columns = ("measured_current", "nominal_current", "t_observed")
        defaults = {
            "defect_id": None,
            "defect_type_id": defect_type,
            "t_environment": 0,
        }
        return [
            {"id": f"{defect_type}{row}", **defaults, **dict(zip(columns, row))}
            for row in readings
        ]

    quadratic_steps = make_steps("square", [(n, 10, n * n / 2) for n in range(3, 16)])
    constant_load_steps = make_steps(
        "steady", [(n / 10, 3 * n / 10, n) for n in range(1, 20)]
    )
    (fit,) = collect_tuples(
        heating_law_fit(
            spark, source(inspection_step=quadratic_steps + constant_load_steps)
        )
    )
    assert fit == pytest.approx(("square", 13, 2, 50, 1))


def test_failed_retraining_preserves_previous_model_and_scores(spark, source, out):
    data_dir = source(inspection_step=[{"id": "april", "started_at": "2026-04-05"}])
    scores = collect_tuples(attention_flag_model(spark, data_dir, output_dir=out))
    files = set(Path(out).rglob("*"))
    failing_metrics = mock.patch.object(
        attention_flag, "report_metrics", side_effect=OSError
    )
    with failing_metrics, pytest.raises(OSError):
        attention_flag_model(spark, data_dir, cutoff=date(2026, 5, 1), output_dir=out)
    assert scores and collect_tuples(Edition(spark, out).read("scores")) == scores
    assert set(Path(out).rglob("*")) == files


@pytest.mark.parametrize(
    ("model", "key", "score"),
    [
        (attention_flag_model, "step_id", "score"),
        (next_visit_defect_risk, "last_step_id", "risk"),
    ],
)
def test_post_cutoff_labels_do_not_leak_into_scores(
    spark, awkward_dir, source, model, key, score
):
    tables = generate_edge_case_tables(seed=1)
    for step in tables["inspection_step"]:
        if step["started_at"] and step["started_at"] >= CUTOFF:
            step.update(
                is_attention_required=not step["is_attention_required"], defect_id=None
            )
    scores = collect_by_key(model(spark, awkward_dir), key, score)
    assert scores and all(0 <= value <= 1 for value in scores.values())
    assert collect_by_key(model(spark, source(**tables)), key, score) == pytest.approx(
        scores, abs=1e-9
    )


@pytest.mark.parametrize(
    ("model", "key", "prediction"),
    [
        (expected_temperature_model, "step_id", "expected_t"),
        (next_visit_defect_risk, "last_step_id", "risk"),
    ],
)
def test_post_cutoff_temperatures_do_not_leak_into_predictions(
    spark, awkward_dir, source, model, key, prediction
):
    tables = generate_edge_case_tables(seed=1)
    for step in tables["inspection_step"]:
        if step["started_at"] and step["started_at"] >= CUTOFF and step["t_observed"]:
            step["t_observed"] = 77
    baseline = collect_by_key(model(spark, awkward_dir), key, prediction)
    perturbed = collect_by_key(model(spark, source(**tables)), key, prediction)
    assert baseline and perturbed == pytest.approx(baseline, abs=1e-9)


@pytest.mark.parametrize(
    "model",
    [
        attention_flag_model,
        next_visit_defect_risk,
        expected_temperature_model,
        equipment_thermal_clusters,
    ],
)
def test_model_handles_empty_or_degenerate_training_data(spark, source, model):
    assert model(spark, source(**dict.fromkeys(SCHEMAS, []))).isEmpty()
    defaults = {"defect_id": None, "measured_current": 50, "nominal_current": 100}
    later_steps = [
        {"id": str(n), "started_at": "2026-05-01", **defaults} for n in range(5)
    ]
    predictions = collect_tuples(
        model(spark, source(inspection_step=[{"defect_id": None}, *later_steps]))
    )
    assert predictions and all(np.isfinite(row[-1]) for row in predictions)
