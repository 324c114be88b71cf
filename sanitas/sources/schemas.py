"""Declared schemas of the stored tables and of incoming visit documents.

Tables are always read with these schemas, never inferred. Table and column
names keep the registry's Spanish names so an export of the operational
database loads unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
LAT = T.DecimalType(10, 8)
LON = T.DecimalType(11, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sectores": _schema(("id", L), ("nombre", S), ("latitud", LAT),
                        ("longitud", LON), ("created_at", TS)),
    "categorias_cie10": _schema(("id", L), ("nombre", S), ("descripcion", S),
                                ("created_at", TS)),
    "patologias_cie10": _schema(("id", L), ("codigo", S), ("nombre", S),
                                ("categoria_id", L), ("created_at", TS)),
    "cat_vacunas_mpps": _schema(("id", L), ("nombre", S), ("edad_minima_meses", I),
                                ("edad_maxima_meses", I), ("dosis_totales", I),
                                ("descripcion", S), ("created_at", TS)),
    "pacientes": _schema(("id", L), ("cedula", S), ("nombre", S), ("apellido", S),
                         ("fecha_nacimiento", D), ("sexo", S), ("telefono", S),
                         ("direccion", S), ("sector_id", L),
                         ("cedula_representante", S), ("activo", B),
                         ("created_at", TS), ("updated_at", TS),
                         ("requiere_vigilancia_constante", B)),
    "registros": _schema(("id", L), ("codigo", S), ("paciente_id", L),
                         ("usuario_id", L), ("fecha", TS), ("observaciones", S),
                         ("created_at", TS)),
    "tratamientos": _schema(("id", L), ("registro_id", L), ("patologia_id", L),
                            ("descripcion", S), ("created_at", TS)),
    "medicamentos": _schema(("id", L), ("tratamiento_id", L), ("nombre", S),
                            ("presentacion", S), ("dosis", S), ("via", S),
                            ("disponibilidad", B), ("es_oficial", B),
                            ("created_at", TS)),
    "registro_vacunacion": _schema(("id", L), ("paciente_id", L), ("vacuna_id", L),
                                   ("numero_dosis", I), ("fecha_aplicacion", D),
                                   ("lote_vacuna", S), ("aplicada_por", L),
                                   ("created_at", TS)),
    "paciente_discapacidades": _schema(("id", L), ("paciente_id", L),
                                       ("discapacidad_id", L),
                                       ("posee_certificado_conapdis", B),
                                       ("numero_certificado", S),
                                       ("observaciones", S), ("created_at", TS)),
    "alerta_eventos": _schema(("event_id", L), ("alerta_id", L), ("evento", S),
                              ("fecha", TS), ("recibido_en", TS), ("tipo", S),
                              ("latitud", LAT), ("longitud", LON), ("direccion", S),
                              ("paciente_id", L), ("usuario_id", L), ("estado", S),
                              ("atendida_por", L), ("observaciones", S)),
}

MEDICATION_DOC = _schema(
    ("nombre", S), ("presentacion", S), ("dosis", S), ("via", S),
    ("presentacion_seleccionada", _schema(("forma", S), ("mg", S))),
    ("dosis_seleccionada", _schema(("valor", S))),
    ("disponibilidad", S), ("es_oficial", S))

DIAGNOSIS_DOC = _schema(("patologia", S), ("cie10", S),
                        ("medicamentos", T.ArrayType(MEDICATION_DOC)))

DISABILITY_DOC = _schema(("discapacidad_id", L), ("posee_certificado_conapdis", B),
                         ("numero_certificado", S), ("observaciones", S))

PATIENT_DOC = _schema(
    ("cedula", S), ("nombre", S), ("apellido", S), ("edad", I),
    ("fecha_nacimiento", S), ("fechaNacimiento", S), ("sexo", S), ("telefono", S),
    ("sector", S), ("direccion", S), ("cedula_representante", S),
    ("requiere_vigilancia_constante", B),
    ("discapacidades", T.ArrayType(DISABILITY_DOC)))

# One incoming visit document, as field devices deliver it in sync batches.
VISIT_DOCUMENT = _schema(
    ("lote", S), ("seq", L), ("recibido_en", TS), ("usuario_id", L),
    ("codigo", S), ("fecha", S), ("observaciones", S), ("paciente_cedula", S),
    ("cedula_representante", S), ("paciente", PATIENT_DOC),
    ("tratamientos", T.ArrayType(DIAGNOSIS_DOC)))

SCHEMAS["visitas_entrantes"] = VISIT_DOCUMENT

# Staff, campaigns and their notifications (tables of the operational registry).
SCHEMAS["roles"] = _schema(("id", L), ("nombre", S), ("descripcion", S), ("created_at", TS))
SCHEMAS["usuarios"] = _schema(("id", L), ("cedula", S), ("nombre", S), ("apellido", S), ("email", S),
                              ("rol_id", L), ("sector_id", L), ("telefono", S), ("activo", B),
                              ("ultimo_login", TS), ("created_at", TS))
SCHEMAS["jornadas_salud"] = _schema(("id", L), ("titulo", S), ("descripcion", S), ("fecha_jornada", TS),
                                    ("lugar", S), ("sector_id", L), ("activa", B), ("creada_por", L),
                                    ("created_at", TS))
SCHEMAS["notificaciones_usuarios"] = _schema(("id", L), ("usuario_id", L), ("jornada_id", L), ("titulo", S),
                                             ("mensaje", S), ("leida", B), ("tipo", S), ("created_at", TS))

# Column defaults of the registry schema: applied where a row was written
# without a value for the column.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "pacientes": {"activo": True, "requiere_vigilancia_constante": False},
    "medicamentos": {"disponibilidad": True, "es_oficial": False},
    "cat_vacunas_mpps": {"dosis_totales": 1},
    "registro_vacunacion": {"numero_dosis": 1},
    "paciente_discapacidades": {"posee_certificado_conapdis": False},
}

# Tables of the stored registry (documents and alert events are inputs).
STORED_TABLES = ["sectores", "categorias_cie10", "patologias_cie10",
                 "cat_vacunas_mpps", "pacientes", "registros", "tratamientos",
                 "medicamentos", "registro_vacunacion", "paciente_discapacidades"]

# Catalogs have a size fixed by their domain (sectors of one district, ICD-10
# codes, the national vaccine schedule); facts grow with the population.
CATALOGS = ["sectores", "categorias_cie10", "patologias_cie10", "cat_vacunas_mpps"]
