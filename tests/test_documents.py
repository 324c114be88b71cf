"""Document reading, resolution and explosion against their reference SQL."""

from __future__ import annotations

import pytest

from sanitas.plans import documents as D
from tests.compare import assert_same, duckdb_over

CASES = [
    (D.read_visit_documents_job, D.READ_VISIT_DOCUMENTS_SQL),
    (D.resolve_birth_dates_job, D.RESOLVE_BIRTH_DATES_SQL),
    (D.resolve_sectors_job, D.RESOLVE_SECTORS_SQL),
    (D.resolve_patient_refs_job, D.RESOLVE_PATIENT_REFS_SQL),
    (D.validate_patient_documents_job, D.VALIDATE_PATIENT_DOCUMENTS_SQL),
    (D.link_minor_patients_job, D.LINK_MINOR_PATIENTS_SQL),
    (D.explode_diagnoses_job, D.EXPLODE_DIAGNOSES_SQL),
    (D.explode_medications_job, D.EXPLODE_MEDICATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_document_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)
