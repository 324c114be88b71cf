"""Catalog maintenance: seeding, ICD-10 classification and import.

Catalogs only ever grow: rows whose natural key is absent are added, and
existing rows are never updated. ICD-10 codes are classified into the
registry's clinical categories by code prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.operators.keys import next_id, positions

# Clinical category of an ICD-10 code by its two-character prefix, then by its
# first letter, in this order of lookup (two-character entries first).
ICD_PREFIX_CATEGORIES = [
    ("A", "Infecciosas"), ("B", "Infecciosas"),
    ("C", "Neoplasias (Cáncer)"), ("D", "Neoplasias (Cáncer)"),
    ("E0", "Metabólicas"), ("E1", "Metabólicas"), ("E2", "Metabólicas"), ("E3", "Metabólicas"),
    ("E4", "Nutricionales"), ("E5", "Nutricionales"), ("E6", "Nutricionales"),
    ("E7", "Metabólicas"), ("E8", "Metabólicas"),
    ("F", "Salud Mental"),
    ("G", "Neurológicas"),
    ("H0", "Oftalmológicas"), ("H1", "Oftalmológicas"), ("H2", "Oftalmológicas"), ("H3", "Oftalmológicas"),
    ("H4", "Oftalmológicas"), ("H5", "Oftalmológicas"),
    ("H6", "Otorrinolaringología"), ("H7", "Otorrinolaringología"), ("H8", "Otorrinolaringología"),
    ("H9", "Otorrinolaringología"),
    ("I", "Cardiovasculares"),
    ("J", "Respiratorias"),
    ("K", "Gastrointestinales"),
    ("L", "Dermatológicas"),
    ("M", "Musculoesqueléticas"),
    ("N", "Genitourinarias (Renales)"),
    ("O", "Materno-Infantil"), ("P", "Materno-Infantil"), ("Q", "Materno-Infantil"),
    ("R", "Síntomas y Hallazgos"),
    ("S", "Traumatismos"), ("T", "Traumatismos / Envenenamientos"),
    ("V", "Causas Externas"), ("W", "Causas Externas"), ("X", "Causas Externas"), ("Y", "Causas Externas"),
    ("Z", "Generales / Otros"),
]

# Category that receives every code no other rule places.
FALLBACK_CATEGORY = "Generales / Otros"


def sync_catalog(current: DataFrame, incoming: DataFrame, key: str = "nombre",
                 order: str = "orden") -> tuple[DataFrame, DataFrame]:
    """Add incoming rows whose key is absent; never update existing ones.

    Keys compare exactly (case-sensitive, no trimming). Among incoming rows
    with one new key the first by ``order`` wins. Returns ``(report, next
    catalog)``: the report has every current key (``nuevo`` false) and each
    added one (``nuevo`` true). New rows get ids after the largest stored one.
    """
    fresh = incoming.join(current.select(key), key, "left_anti")
    cols = [c for c in current.columns if c != "id"]
    firsts = fresh.groupBy(key).agg(F.min_by(F.struct(*[c for c in fresh.columns if c != key]), order).alias("r"))
    firsts = firsts.select(key, *[F.col(f"r.{c}").alias(c) for c in fresh.columns if c != key])
    numbered = positions(firsts, [order], "npos").crossJoin(next_id(current))
    added = numbered.select((F.col("base") + F.col("npos")).alias("id"),
                            *[F.col(c) if c in firsts.columns else F.lit(None).cast(current.schema[c].dataType)
                              .alias(c) for c in cols])
    table = current.unionByName(added.select(*current.columns))
    report = current.select(key, F.lit(False).alias("nuevo")).unionByName(added.select(key, F.lit(True).alias("nuevo")))
    return report, table


def prefix_categories(spark: SparkSession) -> DataFrame:
    """The prefix table as a small DataFrame: ``prefijo, categoria``."""
    return spark.createDataFrame(ICD_PREFIX_CATEGORIES, "prefijo string, categoria string")


def classify_icd(codes: DataFrame, categories: DataFrame, chapters: DataFrame | None = None) -> DataFrame:
    """Category of each code: two-character prefix, first letter, chapter, fallback.

    ``codes`` has ``codigo`` (and optionally ``capitulo``, the code of its
    chapter); ``chapters`` maps ``capitulo -> descripcion``. The category name
    resolves to ``categories.id``; a name missing from ``categories`` falls
    back to ``Generales / Otros``. Output adds ``categoria``, ``categoria_id``
    and ``regla`` (``prefijo2``, ``letra``, ``capitulo`` or ``general``).
    """
    spark = codes.sparkSession
    table = F.broadcast(prefix_categories(spark))
    two = table.select(F.col("prefijo").alias("p2"), F.col("categoria").alias("c2"))
    one = table.select(F.col("prefijo").alias("p1"), F.col("categoria").alias("c1"))
    out = codes.withColumn("p2", F.substring("codigo", 1, 2)).withColumn("p1", F.substring("codigo", 1, 1)) \
        .join(two, "p2", "left").join(one, "p1", "left")
    if chapters is not None and "capitulo" in codes.columns:
        out = out.join(F.broadcast(chapters.select("capitulo", F.col("descripcion").alias("c0"))), "capitulo", "left")
    else:
        out = out.withColumn("c0", F.lit(None).cast("string"))
    name = F.coalesce("c2", "c1", "c0", F.lit(FALLBACK_CATEGORY))
    rule = (F.when(F.col("c2").isNotNull(), "prefijo2").when(F.col("c1").isNotNull(), "letra")
            .when(F.col("c0").isNotNull(), "capitulo").otherwise("general"))
    cats = F.broadcast(categories.select(F.col("nombre").alias("_cn"), F.col("id").alias("_cid")))
    fallback = F.broadcast(categories.filter(F.col("nombre") == FALLBACK_CATEGORY)
                           .select(F.col("id").alias("_fid")).limit(1))
    named = out.withColumn("categoria", name).withColumn("regla", rule) \
        .join(cats, F.col("categoria") == F.col("_cn"), "left").crossJoin(fallback)
    known = F.col("_cid").isNotNull()
    return named.select(*codes.columns,
                        F.when(known, F.col("categoria")).otherwise(F.lit(FALLBACK_CATEGORY)).alias("categoria"),
                        F.coalesce("_cid", "_fid").alias("categoria_id"), "regla")


def ensure_fallback_category(categories: DataFrame) -> DataFrame:
    """Categories with ``Generales / Otros`` added when missing."""
    spark = categories.sparkSession
    seed = spark.createDataFrame([(FALLBACK_CATEGORY, None, 0)], "nombre string, descripcion string, orden int")
    _, table = sync_catalog(categories, seed.withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
    return table


# Downloaded ICD-10 files are JSON arrays of entries with a hierarchy level.
ICD_ENTRY = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("code_0", T.StringType()),
    T.StructField("level", T.IntegerType()), T.StructField("description", T.StringType()),
    T.StructField("name", T.StringType())])

# Entries of this level are the specific codes that become catalog rows.
ICD_CODE_LEVEL = 3


def read_icd_file(spark: SparkSession, path: str) -> DataFrame:
    """A downloaded ICD-10 JSON array file, read with a fixed schema."""
    return spark.read.schema(ICD_ENTRY).option("multiLine", "true").json(path)


def import_icd(codes: DataFrame, categories: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Import level-3 entries of a hierarchical ICD-10 file into the code catalog.

    Entries are named by ``description`` (else ``name``), classified with
    :func:`classify_icd` (chapters are the file's level-0 entries), and added
    when their code is new; the first entry of a repeated code wins.
    Returns ``(report, next codes, next categories)``; the report counts
    inserted and skipped entries.
    """
    cats = ensure_fallback_category(categories)
    chapters = entries.filter(F.col("level") == 0).select(F.col("code").alias("capitulo"), "description") \
        .groupBy("capitulo").agg(F.min("description").alias("descripcion"))
    leaves = entries.filter(F.col("level") == ICD_CODE_LEVEL).withColumn("orden", F.monotonically_increasing_id())
    named = leaves.select(F.col("code").alias("codigo"), F.col("code_0").alias("capitulo"),
                          F.coalesce("description", "name").alias("nombre"), "orden")
    classified = classify_icd(named, cats, chapters)
    incoming = classified.select("codigo", "nombre", "categoria_id", "orden",
                                 F.lit(None).cast("timestamp_ntz").alias("created_at"))
    report_rows, table = sync_catalog(codes, incoming, "codigo", "orden")
    report = report_rows.agg(F.count_if("nuevo").alias("insertados")).crossJoin(
        leaves.agg(F.count(F.lit(1)).alias("total"))).select(
        "insertados", (F.col("total") - F.col("insertados")).alias("omitidos"))
    return report, table, cats
