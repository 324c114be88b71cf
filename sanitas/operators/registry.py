"""Registry maintenance: cleaning, constraint audits, deduplication, keyed
updates and deletes.

Every write computes the next version of the affected tables with joins:
``left_anti`` for deletes, a left join and ``coalesce`` for updates, and
``unionByName`` for inserts. Keyed decisions (first dose of a key, survivor of
a duplicate group) are aggregates per key, never windows over a whole table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import clean_person_name, digits_only, trimmed
from sanitas.operators.ingest import audit_changes, explode_diagnoses, explode_medications, patient_image
from sanitas.operators.keys import dealt, next_id, positions
from sanitas.sources.documents import DOCUMENT_ORDER
from sanitas.sources.schemas import CATALOGS
from sanitas.sources.tables import HealthData

NO_ID = "-"

# Whole patient rows that one task joins: wider than rows of ids.
TASK_PATIENTS = 200_000


# ---------------------------------------------------------------- cleaning


def clean_identities(patients: DataFrame) -> DataFrame:
    """National IDs reduced to digits and person names normalised.

    Idempotent: cleaning a cleaned registry changes nothing.
    """
    return patients.select(
        "id", digits_only(F.col("cedula")).alias("cedula"),
        digits_only(F.col("cedula_representante")).alias("cedula_representante"),
        clean_person_name(F.col("nombre")).alias("nombre"),
        clean_person_name(F.col("apellido")).alias("apellido"))


# ---------------------------------------------------------------- constraints

# NOT NULL columns of the registry schema, per table.
NOT_NULL = {
    "sectores": ["nombre"],
    "categorias_cie10": ["nombre"],
    "patologias_cie10": ["codigo", "nombre"],
    "cat_vacunas_mpps": ["nombre"],
    "pacientes": ["nombre", "apellido", "fecha_nacimiento"],
    "registros": ["codigo", "paciente_id", "usuario_id", "fecha"],
    "tratamientos": ["registro_id", "patologia_id"],
    "medicamentos": ["tratamiento_id", "nombre"],
    "registro_vacunacion": ["paciente_id", "vacuna_id", "numero_dosis", "fecha_aplicacion"],
    "paciente_discapacidades": ["paciente_id", "discapacidad_id"],
}

# Character limits of text columns, per table.
MAX_LENGTH = {
    "pacientes": {"cedula": 20, "telefono": 20, "cedula_representante": 20, "nombre": 100, "apellido": 100},
    "registros": {"codigo": 20},
    "patologias_cie10": {"codigo": 10},
    "medicamentos": {"nombre": 200, "presentacion": 100, "dosis": 200, "via": 50},
    "registro_vacunacion": {"lote_vacuna": 50},
    "paciente_discapacidades": {"numero_certificado": 50},
}

# Allowed values (NULL is allowed).
ALLOWED = {"pacientes": {"sexo": ["Masculino", "Femenino", "Otro", ""]}}

# Unique keys; NULLs never collide.
UNIQUE = {
    "pacientes": [["cedula"]],
    "registros": [["codigo"]],
    "patologias_cie10": [["codigo"]],
    "registro_vacunacion": [["paciente_id", "vacuna_id", "numero_dosis"]],
    "paciente_discapacidades": [["paciente_id", "discapacidad_id"]],
}

# Foreign keys: (table, column, referenced table).
FOREIGN_KEYS = [
    ("pacientes", "sector_id", "sectores"),
    ("registros", "paciente_id", "pacientes"),
    ("tratamientos", "registro_id", "registros"),
    ("tratamientos", "patologia_id", "patologias_cie10"),
    ("medicamentos", "tratamiento_id", "tratamientos"),
    ("patologias_cie10", "categoria_id", "categorias_cie10"),
    ("registro_vacunacion", "paciente_id", "pacientes"),
    ("registro_vacunacion", "vacuna_id", "cat_vacunas_mpps"),
    ("paciente_discapacidades", "paciente_id", "pacientes"),
]


def rule_name(table: str, cols: list[str], kind: str) -> str:
    return f"{table}.{'+'.join(cols)}:{kind}"


def _row_rules(table: str) -> list[tuple[str, Column]]:
    rules = [(rule_name(table, [c], "not_null"), F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [(rule_name(table, [c], "length"), F.length(F.col(c)) > n)
              for c, n in MAX_LENGTH.get(table, {}).items()]
    rules += [(rule_name(table, [c], "check"), F.col(c).isNotNull() & ~F.col(c).isin(vals))
              for c, vals in ALLOWED.get(table, {}).items()]
    return rules


def check_constraints(db: HealthData) -> DataFrame:
    """One row per violating row and rule: ``tabla, id, regla``.

    Row-local rules (NOT NULL, length, allowed values) are evaluated in one
    scan per table into an array of broken rules; unique keys are counted per
    key and joined back; foreign keys are ``left_anti`` joins against the
    referenced ids. Rows are dealt by key to tasks of bounded size.
    """
    parts: list[DataFrame] = []
    for table in sorted(set(NOT_NULL) | set(MAX_LENGTH) | set(ALLOWED)):
        rules = _row_rules(table)
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        parts.append(db.table(table).select(F.lit(table).alias("tabla"), "id", F.explode(broken).alias("regla")))
    for table, keys in UNIQUE.items():
        for cols in keys:
            df = db.table(table)
            any_null = F.lit(False)
            for c in cols:
                any_null = any_null | F.col(c).isNull()
            present = dealt(df.filter(~any_null).select("id", *cols), db.rows(table), *cols)
            repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
            parts.append(present.join(repeated, cols, "left_semi").select(
                F.lit(table).alias("tabla"), "id", F.lit(rule_name(table, cols, "unique")).alias("regla")))
    for table, col, ref in FOREIGN_KEYS:
        child = db.table(table).filter(F.col(col).isNotNull()).select("id", col)
        if ref in CATALOGS:
            parent = db.catalog(ref).select(F.col("id").alias(col))
        else:
            rows = max(db.rows(table), db.rows(ref))
            child, parent = dealt(child, rows, col), dealt(db.table(ref).select(F.col("id").alias(col)), rows, col)
        parts.append(child.join(parent, col, "left_anti").select(
            F.lit(table).alias("tabla"), "id", F.lit(rule_name(table, [col], "fk")).alias("regla")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints_sql() -> str:
    """The same audit stated in SQL, from the same rule tables."""
    selects = []
    for table in sorted(set(NOT_NULL) | set(MAX_LENGTH) | set(ALLOWED)):
        for c in NOT_NULL.get(table, []):
            selects.append(f"SELECT '{table}' AS tabla, id, '{rule_name(table, [c], 'not_null')}' AS regla "
                           f"FROM {table} WHERE {c} IS NULL")
        for c, n in MAX_LENGTH.get(table, {}).items():
            selects.append(f"SELECT '{table}', id, '{rule_name(table, [c], 'length')}' FROM {table} "
                           f"WHERE length({c}) > {n}")
        for c, vals in ALLOWED.get(table, {}).items():
            quoted = ", ".join(f"'{v}'" for v in vals)
            selects.append(f"SELECT '{table}', id, '{rule_name(table, [c], 'check')}' FROM {table} "
                           f"WHERE {c} IS NOT NULL AND {c} NOT IN ({quoted})")
    for table, keys in UNIQUE.items():
        for cols in keys:
            cl = ", ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            selects.append(f"SELECT '{table}', id, '{rule_name(table, cols, 'unique')}' FROM {table} "
                           f"WHERE {nn} AND ({cl}) IN (SELECT ({cl}) FROM {table} WHERE {nn} "
                           f"GROUP BY {cl} HAVING count(*) > 1)")
    for table, col, ref in FOREIGN_KEYS:
        selects.append(f"SELECT '{table}', id, '{rule_name(table, [col], 'fk')}' FROM {table} t "
                       f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.id = t.{col})")
    return "\nUNION ALL\n".join(selects)


# ---------------------------------------------------------------- duplicates


def duplicate_groups(patients: DataFrame) -> DataFrame:
    """National IDs (as stored; NULL and ``-`` skipped) held by two or more rows."""
    ids = patients.filter(F.col("cedula").isNotNull() & (F.col("cedula") != NO_ID))
    return ids.groupBy("cedula").agg(F.count(F.lit(1)).alias("n"),
                                     F.sort_array(F.collect_list("id")).alias("ids")).filter("n > 1")


@dataclass
class MergeResult:
    report: DataFrame
    db: HealthData
    audit: DataFrame


def _survivors(patients: DataFrame) -> DataFrame:
    """``paciente_id -> superviviente`` for every row of a duplicate group except the survivor."""
    ids = patients.filter(F.col("cedula").isNotNull() & (F.col("cedula") != NO_ID))
    lowest = ids.groupBy("cedula").agg(F.min("id").alias("superviviente"), F.count(F.lit(1)).alias("n")) \
        .filter("n > 1")
    return ids.join(lowest, "cedula").filter(F.col("id") != F.col("superviviente")).select(
        F.col("id").alias("paciente_id"), "superviviente")


def _repoint_keyed(rows: DataFrame, losers: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Repoint child rows keyed by (patient, ``key``) from losers to survivors.

    A loser's row whose key the survivor already holds is dropped; among
    losers' rows with one key the lowest row id is kept. Returns the next
    table and the per-loser count of repointed rows.
    """
    owner = rows.join(losers, "paciente_id", "left").withColumn(
        "dest", F.coalesce("superviviente", "paciente_id"))
    affected = owner.join(losers.select(F.col("superviviente").alias("dest")).distinct(), "dest", "left_semi")
    keep = affected.groupBy("dest", *key).agg(F.min_by("id", F.struct(
        F.col("superviviente").isNotNull().alias("from_loser"), F.col("id"))).alias("keep_id"))
    decided = owner.join(keep, ["dest", *key], "left").withColumn(
        "kept", F.col("keep_id").isNull() | (F.col("keep_id") == F.col("id")))
    moved = decided.filter(F.col("superviviente").isNotNull() & F.col("kept")).groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("n"))
    table = decided.filter("kept").withColumn("paciente_id", F.col("dest")).select(*rows.columns)
    return table, moved


def audit_deletes(patients: DataFrame, removed: DataFrame, now: str) -> DataFrame:
    """One DELETE row per patient whose ``id`` is in ``removed``, with its last image."""
    return patients.join(removed, "id", "left_semi").select(
        F.col("id").alias("paciente_id"), F.col("cedula").alias("cedula_afectada"), F.lit("DELETE").alias("operacion"),
        patient_image().alias("datos_anteriores"), F.lit(None).cast("string").alias("datos_nuevos"),
        F.lit(now).cast("timestamp_ntz").alias("fecha"))


def merge_duplicates(db: HealthData, now="2026-01-01 00:00:00") -> MergeResult:
    """Collapse patients sharing a national ID into the lowest id.

    Visits and alert events are repointed; doses and disability rows are
    repointed unless the survivor already holds their key. The removed rows
    are deleted and audited.
    """
    losers = _survivors(db.pacientes)
    visits = db.registros.join(losers, "paciente_id", "left")
    registros = visits.withColumn("paciente_id", F.coalesce("superviviente", "paciente_id")) \
        .select(*db.registros.columns)
    v_moved = visits.filter(F.col("superviviente").isNotNull()).groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("n"))
    doses, d_moved = _repoint_keyed(db.registro_vacunacion, losers, ["vacuna_id", "numero_dosis"])
    disab, x_moved = _repoint_keyed(db.paciente_discapacidades, losers, ["discapacidad_id"])
    events = db.alerta_eventos.join(losers, "paciente_id", "left")
    alerts = events.withColumn("paciente_id", F.coalesce("superviviente", "paciente_id")) \
        .select(*db.alerta_eventos.columns)
    a_moved = events.filter(F.col("superviviente").isNotNull()).groupBy("paciente_id").agg(
        F.count_distinct("event_id").alias("n"))  # an event may be stored more than once
    zero = F.lit(0).cast("bigint")
    report = (losers.join(v_moved.withColumnRenamed("n", "visitas"), "paciente_id", "left")
              .join(d_moved.withColumnRenamed("n", "dosis"), "paciente_id", "left")
              .join(x_moved.withColumnRenamed("n", "discapacidades"), "paciente_id", "left")
              .join(a_moved.withColumnRenamed("n", "alertas"), "paciente_id", "left")
              .select(F.col("paciente_id").alias("eliminado"), "superviviente",
                      *[F.coalesce(c, zero).alias(c) for c in ["visitas", "dosis", "discapacidades", "alertas"]]))
    pacientes = db.pacientes.join(losers, db.pacientes["id"] == losers["paciente_id"], "left_anti")
    audit = audit_deletes(db.pacientes, losers.select(F.col("paciente_id").alias("id")), now)
    new_db = db.replace(pacientes=pacientes, registros=registros, registro_vacunacion=doses,
                        paciente_discapacidades=disab, alerta_eventos=alerts)
    return MergeResult(report, new_db, audit)


# ---------------------------------------------------------------- medication names


def _name_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def infer_spelling_map(meds: DataFrame) -> DataFrame:
    """``clave -> correcto``: the most used exact spelling of each folded name.

    Folded names group case and edge-space variants; ties go to the smallest
    spelling in binary order. Only keys with more than one spelling in use
    are returned, since only those have wrong spellings.
    """
    counts = meds.groupBy(_name_key(F.col("nombre")).alias("clave"), "nombre").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.groupBy("clave").agg(
        F.min_by("nombre", F.struct(-F.col("n"), F.col("nombre"))).alias("correcto"),
        F.count(F.lit(1)).alias("variantes")).filter("variantes > 1").drop("variantes")


def merge_medication_names(meds: DataFrame, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite wrong spellings to their mapped right one and mark them official.

    ``mapping`` has ``clave`` (lower-cased trimmed name) and ``correcto``.
    Returns ``(changed rows, next medicamentos)``; rows already spelled right
    are not changed.
    """
    keyed = meds.withColumn("clave", _name_key(F.col("nombre"))).join(mapping, "clave", "left")
    wrong = F.col("correcto").isNotNull() & (F.col("nombre") != F.col("correcto"))
    changed = keyed.filter(wrong).select("id", F.col("nombre").alias("nombre_anterior"),
                                         F.col("correcto").alias("nombre"), F.lit(True).alias("es_oficial"))
    table = keyed.select(*[F.when(wrong, F.col("correcto")).otherwise(F.col("nombre")).alias("nombre")
                           if c == "nombre" else
                           (F.when(wrong, F.lit(True)).otherwise(F.col("es_oficial")).alias("es_oficial")
                            if c == "es_oficial" else F.col(c)) for c in meds.columns])
    return changed, table


def canonize_medication_names(meds: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rewrite case and space variants of canonical names to their given spelling.

    ``names`` has ``nombre`` and ``orden``; blank names are rejected. A row
    matches when its lower-cased trimmed name equals the lower-cased
    canonical one. Returns ``(counts per name, next medicamentos, rejected names)``.
    """
    valid = names.filter(trimmed(F.col("nombre")).isNotNull())
    rejected = names.filter(trimmed(F.col("nombre")).isNull())
    canon = valid.groupBy(F.lower(F.col("nombre")).alias("clave")).agg(
        F.min_by("nombre", "orden").alias("canonico"))
    keyed = meds.withColumn("clave", _name_key(F.col("nombre"))).join(canon, "clave", "left")
    counts = keyed.filter(F.col("canonico").isNotNull()).groupBy("clave").agg(F.count(F.lit(1)).alias("n"))
    report = valid.withColumn("clave", F.lower(F.col("nombre"))).join(counts, "clave", "left").select(
        "nombre", F.coalesce("n", F.lit(0).cast("bigint")).alias("afectados"))
    hit = F.col("canonico").isNotNull()
    table = keyed.select(*[F.when(hit, F.col("canonico")).otherwise(F.col("nombre")).alias("nombre")
                           if c == "nombre" else
                           (F.when(hit, F.lit(True)).otherwise(F.col("es_oficial")).alias("es_oficial")
                            if c == "es_oficial" else F.col(c)) for c in meds.columns])
    return report, table, rejected


# ---------------------------------------------------------------- keyed updates and deletes


def deactivate_patients(db: HealthData, ids: DataFrame, now="2026-01-01 00:00:00") -> tuple[DataFrame, DataFrame,
                                                                                             DataFrame]:
    """Soft-delete requested ids: ``(outcome per id, next pacientes, audit rows)``."""
    # Every join is on the patient's id, so each reuses this partitioning.
    rows = db.rows("pacientes")
    patients, req = dealt(db.pacientes, rows, "id", task_rows=TASK_PATIENTS), \
        dealt(ids.select("id"), rows, "id", task_rows=TASK_PATIENTS).distinct()
    exists = patients.select("id", F.lit(True).alias("existe"), F.col("activo").alias("estaba_activo"))
    decided = req.join(exists, "id", "left")
    outcome = decided.select(
        "id", F.when(F.col("existe").isNull(), "no_existe")
        .when(F.coalesce(F.col("estaba_activo"), F.lit(False)), "desactivado")
        .otherwise("ya_inactivo").alias("resultado")).checkpoint()
    targets = outcome.filter(F.col("resultado") == "desactivado").select("id")
    ts = F.lit(now).cast("timestamp_ntz")
    flagged = patients.join(targets.withColumn("_hit", F.lit(True)), "id", "left")
    after = flagged.select(*[F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("activo")).alias("activo")
                             if c == "activo" else
                             (F.when(F.col("_hit"), ts).otherwise(F.col("updated_at")).alias("updated_at")
                              if c == "updated_at" else F.col(c)) for c in db.pacientes.columns])
    return outcome, after, audit_changes(patients, after, targets, ts)


@dataclass
class DeleteResult:
    report: DataFrame
    db: HealthData
    audit: DataFrame


def delete_patients(db: HealthData, ids: DataFrame, now="2026-01-01 00:00:00") -> DeleteResult:
    """Delete patients with the schema's rules.

    Visits restrict (a patient with any visit stays); doses and disability
    rows cascade; alert events keep the alert with the patient set to NULL.
    """
    req = ids.select(F.col("id").alias("paciente_id")).distinct()
    seen = db.registros.select("paciente_id").distinct().withColumn("restringido", F.lit(True))
    decided = req.join(seen, "paciente_id", "left").withColumn(
        "borrado", F.col("restringido").isNull())
    gone = decided.filter("borrado").select("paciente_id")
    doses = db.registro_vacunacion.join(gone, "paciente_id", "left_semi").groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("dosis"))
    disab = db.paciente_discapacidades.join(gone, "paciente_id", "left_semi").groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("discapacidades"))
    alerts = db.alerta_eventos.join(gone, "paciente_id", "left_semi").groupBy("paciente_id").agg(
        F.count_distinct("event_id").alias("alertas"))
    zero = F.lit(0).cast("bigint")
    report = decided.join(doses, "paciente_id", "left").join(disab, "paciente_id", "left") \
        .join(alerts, "paciente_id", "left").select(
        "paciente_id", "borrado", *[F.coalesce(c, zero).alias(c) for c in ["dosis", "discapacidades", "alertas"]])
    flag = gone.withColumn("_gone", F.lit(True))
    events = db.alerta_eventos.join(flag, "paciente_id", "left").select(
        *[F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("paciente_id")).alias("paciente_id")
          if c == "paciente_id" else F.col(c) for c in db.alerta_eventos.columns])
    new_db = db.replace(
        pacientes=db.pacientes.join(gone.withColumnRenamed("paciente_id", "id"), "id", "left_anti"),
        registro_vacunacion=db.registro_vacunacion.join(gone, "paciente_id", "left_anti"),
        paciente_discapacidades=db.paciente_discapacidades.join(gone, "paciente_id", "left_anti"),
        alerta_eventos=events)
    return DeleteResult(report, new_db, audit_deletes(db.pacientes, gone.withColumnRenamed("paciente_id", "id"), now))


def record_doses(db: HealthData, doses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append doses, rejecting a repeated (patient, vaccine, dose number) or an inactive patient.

    ``doses`` has ``orden`` (arrival order), ``paciente_id``, ``vacuna_id``,
    ``numero_dosis`` and ``fecha_aplicacion``. Returns ``(outcome, next table)``.
    """
    key = ["paciente_id", "vacuna_id", "numero_dosis"]
    stored = db.registro_vacunacion.select(*key).distinct().withColumn("guardada", F.lit(True))
    firsts = doses.groupBy(*key).agg(F.min("orden").alias("primera"))
    active = db.active_patients().select(F.col("id").alias("paciente_id"), F.lit(True).alias("activo"))
    decided = doses.join(stored, key, "left").join(firsts, key, "left").join(active, "paciente_id", "left")
    ok = F.col("guardada").isNull() & (F.col("orden") == F.col("primera")) & F.col("activo").isNotNull()
    decided = decided.withColumn("aceptada", ok)
    base = next_id(db.registro_vacunacion)
    new_rows = decided.filter("aceptada").crossJoin(base).select(
        (F.col("base") + F.col("orden")).alias("id"), *key, "fecha_aplicacion",
        F.lit(None).cast("string").alias("lote_vacuna"), F.lit(None).cast("bigint").alias("aplicada_por"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"))
    table = db.registro_vacunacion.unionByName(new_rows)
    return decided.select("orden", *key, "aceptada"), table


def remove_doses(doses: DataFrame, requests: DataFrame) -> DataFrame:
    """Next dose table: a dose goes only when a request names its id with its own patient."""
    return doses.join(requests.select("paciente_id", "id"), ["paciente_id", "id"], "left_anti")


def remove_diagnoses(db: HealthData, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete diagnosis lines named with their own visit, with their prescriptions.

    Returns ``(next tratamientos, next medicamentos)``.
    """
    named = db.tratamientos.join(requests.select("registro_id", "id"), ["registro_id", "id"], "left_semi")
    gone = named.select(F.col("id").alias("tratamiento_id"))
    lines = db.tratamientos.join(named.select("id"), "id", "left_anti")
    meds = db.medicamentos.join(gone, "tratamiento_id", "left_anti")
    return lines, meds


def add_diagnoses(db: HealthData, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Append diagnosis lines (and their prescriptions) to stored visits named by code.

    ``requests`` carry ``lote``, ``seq``, ``codigo`` and ``tratamientos`` as in
    visit documents. Codes resolve as on ingest (unknown becomes ``Z00.0``);
    prescription flags are false unless true-valued, and false stays false.
    Returns ``(added lines report, new line rows, new prescription rows,
    rejected requests)``.
    """
    visits = db.registros.select(F.col("id").alias("registro_id"), F.col("codigo").alias("_code"))
    req = requests.withColumn("_code", trimmed(F.col("codigo")))
    matched = req.join(visits, "_code", "left")
    rejected = matched.filter(F.col("registro_id").isNull()).select("lote", "seq", "codigo")
    ok = matched.filter(F.col("registro_id").isNotNull())
    ok = positions(ok, DOCUMENT_ORDER, "rpos")
    keys = ["rpos", "registro_id", "lote", "seq"]
    lines = explode_diagnoses(ok, db.catalog("patologias_cie10"), keys)
    meds = explode_medications(ok, keys)
    widths = ok.agg(
        F.greatest(F.max(F.size(F.coalesce("tratamientos", F.array()))), F.lit(1)).alias("w_lines"),
        F.greatest(F.max(F.aggregate(F.coalesce("tratamientos", F.array()), F.lit(0), lambda a, t: F.greatest(
            a, F.size(F.coalesce(t["medicamentos"], F.array()))))), F.lit(1)).alias("w_meds"))
    bases = next_id(db.tratamientos).select(F.col("base").alias("t_base")).crossJoin(
        next_id(db.medicamentos).select(F.col("base").alias("m_base"))).crossJoin(widths)
    line_key = F.col("rpos") * F.col("w_lines") + F.col("pos")
    new_lines = lines.crossJoin(F.broadcast(bases)).select(
        (F.col("t_base") + line_key).alias("id"), "registro_id", "patologia_id", "descripcion",
        F.lit(None).cast("timestamp_ntz").alias("created_at"), "lote", "seq", "pos", "codigo")
    new_meds = meds.crossJoin(F.broadcast(bases)).select(
        (F.col("m_base") + line_key * F.col("w_meds") + F.col("mpos")).alias("id"),
        (F.col("t_base") + line_key).alias("tratamiento_id"), "nombre", "presentacion", "dosis", "via",
        "disponibilidad", "es_oficial", F.lit(None).cast("timestamp_ntz").alias("created_at"))
    report = new_lines.select("registro_id", "lote", "seq", "pos", "codigo", "patologia_id")
    return report, new_lines.drop("lote", "seq", "pos", "codigo"), new_meds, rejected


# Referential actions of the registry schema: for each parent table, the
# child tables that reference it, the referencing column and the action taken
# when a parent row is deleted.
ON_DELETE = {
    "pacientes": [("registros", "paciente_id", "restrict"),
                  ("registro_vacunacion", "paciente_id", "cascade"),
                  ("paciente_discapacidades", "paciente_id", "cascade"),
                  ("alerta_eventos", "paciente_id", "set_null")],
    "registros": [("tratamientos", "registro_id", "cascade")],
    "tratamientos": [("medicamentos", "tratamiento_id", "cascade")],
    "patologias_cie10": [("tratamientos", "patologia_id", "restrict")],
    "categorias_cie10": [("patologias_cie10", "categoria_id", "set_null")],
    "sectores": [("pacientes", "sector_id", "set_null")],
    "cat_vacunas_mpps": [("registro_vacunacion", "vacuna_id", "restrict")],
}


def _deletable(db: HealthData, table: str, ids: DataFrame) -> DataFrame:
    """Requested ids of ``table`` that exist and no restricting child row references."""
    keep = db.table(table).select("id").join(ids.select("id").distinct(), "id", "left_semi")
    for child, col, action in ON_DELETE.get(table, []):
        if action == "restrict":
            used = db.table(child).select(F.col(col).alias("id")).filter(F.col("id").isNotNull())
            keep = keep.join(used, "id", "left_anti")
    return keep


def delete_rows(db: HealthData, table: str, ids: DataFrame) -> tuple[HealthData, DataFrame]:
    """Delete rows of ``table`` by id, applying cascade, set-null and restrict rules.

    A row referenced by a restricting child stays. Cascades follow the chain
    (a visit takes its lines, a line takes its prescriptions); set-null
    children keep their rows with the reference cleared. Every step is a
    ``left_anti`` or left join on the key. Returns the next bundle and a
    report of rows removed or cleared per table.
    """
    gone = {table: _deletable(db, table, ids)}
    cleared: dict[str, DataFrame] = {}
    pending = [table]
    while pending:
        parent = pending.pop(0)
        for child, col, action in ON_DELETE.get(parent, []):
            hit = db.table(child).join(gone[parent].withColumnRenamed("id", col), col, "left_semi").select("id")
            if action == "cascade":
                gone[child] = hit if child not in gone else gone[child].unionByName(hit).distinct()
                pending.append(child)
            elif action == "set_null":
                cleared[child] = db.table(child).join(gone[parent].withColumnRenamed("id", col), col, "left_semi")
    frames = {}
    for name, removed in gone.items():
        frames[name] = db.table(name).join(removed, "id", "left_anti")
    for name, _ in cleared.items():
        refs = [(col, gone[parent]) for parent, rules in ON_DELETE.items() if parent in gone
                for child, col, action in rules if child == name and action == "set_null"]
        base = frames.get(name, db.table(name))
        for col, removed in refs:
            flag = removed.select(F.col("id").alias(col), F.lit(True).alias("_null"))
            base = base.join(flag, col, "left").select(
                *[F.when(F.col("_null"), F.lit(None).cast(base.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                  if c == col else F.col(c) for c in db.table(name).columns])
        frames[name] = base
    report = None
    for name, removed in gone.items():
        part = removed.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), F.lit("borradas").alias("accion"), "filas")
        report = part if report is None else report.unionByName(part)
    for name, rows in cleared.items():
        part = rows.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), F.lit("referencia_nula").alias("accion"), "filas")
        report = report.unionByName(part)
    return db.replace(**frames), report


# The reference that each table's rows may not leave open: column and table.
PARENTS = {"pacientes": ("sector_id", "sectores"), "registros": ("paciente_id", "pacientes"),
           "tratamientos": ("registro_id", "registros"), "medicamentos": ("tratamiento_id", "tratamientos"),
           "paciente_discapacidades": ("paciente_id", "pacientes")}


def compare_versions(before: HealthData, after: HealthData) -> DataFrame:
    """Per table: rows before and after a write, and what the later version has wrong.

    ``huerfanas`` counts rows whose reference names no row, ``repetidas`` rows
    beyond the first of each id.
    """
    parts = []
    for name, (column, parent) in PARENTS.items():
        rows = after.table(name)
        stored = before.table(name).agg(F.count(F.lit(1)).alias("antes"))
        per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        ids = per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("despues"),
                         F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repetidas"))
        orphans = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
            F.count(F.lit(1)).alias("n")).join(after.table(parent).select(F.col("id").alias("_ref")), "_ref", "left_anti") \
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("huerfanas"))
        parts.append(stored.crossJoin(ids).crossJoin(orphans).select(
            F.lit(name).alias("tabla"), "antes", "despues", "huerfanas", "repetidas"))
    return reduce(DataFrame.unionByName, parts)
