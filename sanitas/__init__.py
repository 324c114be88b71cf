"""Community-health surveillance analytics on Apache Spark.

The package turns a neighbourhood health registry (patients, visits, diagnosis
lines, prescriptions, vaccine doses, disabilities and emergency alerts) into
DataFrame jobs: ingestion of field-device visit documents, registry cleaning
and deduplication, nested clinical histories, epidemiological dashboards,
vaccination coverage, and rule-based outbreak alerts, in batch and as
Structured Streaming queries.

Layout:

* ``sources``   typed reads of the stored tables and incoming documents, catalog
                maintenance and versioned writes.
* ``functions`` column-expression helpers (ages, text cleaning, rounding, JSON
                literals) that stay inside whole-stage code generation.
* ``operators`` ``DataFrame -> DataFrame`` operators over a :class:`HealthData`
                bundle.
* ``plans``     ready-to-run jobs: open a data folder, run operators with the
                documented defaults, return a flat DataFrame.
* ``streaming`` Structured Streaming forms of ingestion, outbreak detection
                and alert state.
"""

from sanitas.sources.tables import HealthData, open_dataset

__all__ = ["HealthData", "open_dataset"]
