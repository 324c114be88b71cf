"""The nested dashboard row holds exactly the rows of its pieces, in order."""

from __future__ import annotations

from sanitas.operators import dashboard as dash
from sanitas.sources.tables import open_dataset


def test_dashboard_matches_its_pieces(spark, small_dir):
    db = open_dataset(spark, small_dir)
    row = dash.dashboard(db).collect()[0]
    totals = dash.visit_totals(db).collect()[0]
    assert (row["visitas"], row["pacientes"], row["visitas_hoy"]) == tuple(totals)
    assert [(x["nombre"], x["total"]) for x in row["patologias"]] == \
        [(r["nombre"], r["total"]) for r in dash.top_pathologies(db).orderBy("rank").collect()]
    assert [(x["banda"], x["pacientes"]) for x in row["edades"]] == \
        [(r["banda"], r["pacientes"]) for r in dash.age_distribution(db).orderBy("orden").collect()]
    sexes = sorted(dash.sex_distribution(db).collect(), key=lambda r: (-r["pacientes"], r["sexo"], r["valor"] or ""))
    assert [(x["sexo"], x["pacientes"]) for x in row["sexos"]] == [(r["sexo"], r["pacientes"]) for r in sexes]
    assert [x["sector"] for x in row["sectores"]] == \
        [r["sector"] for r in dash.sector_ranking(db).orderBy("rank").collect()]


def test_dashboard_empty_period_gives_zeros(spark, small_dir):
    db = open_dataset(spark, small_dir)
    row = dash.dashboard(db, dash.Period("1990-01-01", "1990-02-01")).collect()[0]
    assert row["visitas"] == 0 and row["pacientes"] == 0 and float(row["edad_promedio"]) == 0.0
    assert row["patologias"] == [] and row["sectores"] == [] and row["sexos"] == []
