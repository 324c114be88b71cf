"""Plan checks: every job stays in the JVM and avoids cartesian products and full scans.

Plans are read from ``explain`` output, the same text an operator would read.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from sanitas.plans import documents, registry, reports, views

JOBS = [reports.dashboard_job, reports.sector_report_job, reports.detect_outbreaks_job,
        reports.surveillance_feed_job, reports.child_vaccine_status_job, reports.vaccination_coverage_job,
        reports.monthly_visit_trend_job, reports.suggest_codes_job, reports.approx_sector_month_patients_job,
        views.patient_histories_job, views.search_patients_job, views.list_visits_job, views.visit_details_job,
        registry.check_constraints_job, documents.read_visit_documents_job, documents.explode_medications_job]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in plan, marker


def test_period_filters_reach_the_scan(spark, small_dir):
    plan = _plan(reports.top_pathologies_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2025-01-01T00:00)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.detect_outbreaks_job(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,paciente_id:bigint,fecha:timestamp_ntz>" in plan
    assert "observaciones" not in plan
