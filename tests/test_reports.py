"""Reports against their reference SQL on the small and the odd data sets."""

from __future__ import annotations

import pytest

from sanitas.plans import reports as R
from sanitas.sources.tables import open_dataset
from tests.compare import assert_same, duckdb_over

CASES = [
    (R.visit_totals_job, R.VISIT_TOTALS_SQL),
    (R.top_pathologies_job, R.TOP_PATHOLOGIES_SQL),
    (R.top_medications_job, R.TOP_MEDICATIONS_SQL),
    (R.age_distribution_job, R.AGE_DISTRIBUTION_SQL),
    (R.category_distribution_job, R.CATEGORY_DISTRIBUTION_SQL),
    (R.sex_distribution_job, R.SEX_DISTRIBUTION_SQL),
    (R.mean_age_per_visit_job, R.MEAN_AGE_PER_VISIT_SQL),
    (R.triage_distribution_job, R.TRIAGE_DISTRIBUTION_SQL),
    (R.sector_ranking_job, R.SECTOR_RANKING_SQL),
    (R.monthly_visit_trend_job, R.MONTHLY_VISIT_TREND_SQL),
    (R.pathology_share_job, R.PATHOLOGY_SHARE_SQL),
    (R.medication_gaps_job, R.MEDICATION_GAPS_SQL),
    (R.sector_demographics_job, R.SECTOR_DEMOGRAPHICS_SQL),
    (R.sector_age_distribution_job, R.SECTOR_AGE_DISTRIBUTION_SQL),
    (R.sector_top_pathologies_job, R.SECTOR_TOP_PATHOLOGIES_SQL),
    (R.sector_top_medications_job, R.SECTOR_TOP_MEDICATIONS_SQL),
    (R.sector_visit_counts_job, R.SECTOR_VISIT_COUNTS_SQL),
    (R.child_vaccine_status_job, R.CHILD_VACCINE_STATUS_SQL),
    (R.vaccination_coverage_job, R.VACCINATION_COVERAGE_SQL),
    (R.coverage_by_sector_job, R.COVERAGE_BY_SECTOR_SQL),
    (R.vaccine_gap_ranking_job, R.VACCINE_GAP_RANKING_SQL),
    (R.doses_by_vaccine_job, R.DOSES_BY_VACCINE_SQL),
    (R.vaccination_cards_job, R.VACCINATION_CARDS_SQL),
    (R.disability_summary_job, R.DISABILITY_SUMMARY_SQL),
    (R.disability_by_type_job, R.DISABILITY_BY_TYPE_SQL),
    (R.disabilities_by_sector_job, R.DISABILITIES_BY_SECTOR_SQL),
    (R.lapsed_patients_job, R.LAPSED_PATIENTS_SQL),
    (R.detect_outbreaks_job, R.DETECT_OUTBREAKS_SQL),
    (R.surveillance_feed_job, R.SURVEILLANCE_FEED_SQL),
    (R.flag_chronic_job, R.FLAG_CHRONIC_SQL),
    (R.suggest_codes_job, R.SUGGEST_CODES_SQL),
    (R.lapsed_chronic_patients_job, R.LAPSED_CHRONIC_PATIENTS_SQL),
    (R.sector_chronic_burden_job, R.SECTOR_CHRONIC_BURDEN_SQL),
    (R.dose_schedule_delays_job, R.DOSE_SCHEDULE_DELAYS_SQL),
    (R.vaccine_dose_demand_job, R.VACCINE_DOSE_DEMAND_SQL),
    (R.weekly_outbreak_zones_job, R.WEEKLY_OUTBREAK_ZONES_SQL),
    (R.medication_shortages_job, R.MEDICATION_SHORTAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_approx_distinct_patients_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb_over(folder)
    exact = {(r[0], str(r[1])): r[2] for r in con.execute(
        "SELECT p.sector_id, CAST(date_trunc('month', r.fecha) AS DATE), count(DISTINCT r.paciente_id) "
        "FROM registros r LEFT JOIN pacientes p ON p.id = r.paciente_id GROUP BY 1, 2").fetchall()}
    got = R.approx_sector_month_patients_job(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["sector_id"], str(r["mes"]))]
        assert abs(r["pacientes_estimados"] - e) <= 0.05 * e, (r, e)


def test_all_lapsed_patients_rank_like_the_first_ten(spark, small_dir):
    from sanitas.operators.surveillance import lapsed_patients

    everyone = lapsed_patients(open_dataset(spark, small_dir), k=None)
    n = everyone.count()
    assert n > 10 and {r["rank"] for r in everyone.select("rank").collect()} == set(range(1, n + 1))
    assert sorted(everyone.filter("rank <= 10").collect()) == sorted(R.lapsed_patients_job(spark, small_dir).collect())


def test_codes_are_suggested_by_tasks_of_bounded_size(spark, small_dir, monkeypatch, capsys):
    from sanitas.operators import surveillance
    monkeypatch.setattr(surveillance, "TASK_NOTES", 20)
    found = R.suggest_codes_job(spark, small_dir)
    found.explain("formatted")
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same(found, duckdb_over(small_dir), R.SUGGEST_CODES_SQL)
