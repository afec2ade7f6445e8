"""The mart: every dimension, fact and snapshot as a lazily built, shared DataFrame.

A :class:`Mart` wraps the source tables of one extract. Each table is built on
first use and memoised, so reports that need the same fact share one plan. With
``stored`` set, tables that have a published version in that warehouse are read
from it instead of being rebuilt from the sources: reports then run on the
materialised mart, as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.operators import dims, enrich, facts, snapshots
from rxmart.sources.readers import Sources

# Mart tables built from the sources, in build order (a table may read earlier ones).
FACT_TABLES = (
    "docs_daily", "channel_daily", "version_daily", "prescriber_daily", "prescriber_type_daily",
    "specialty_daily", "prescriber_patient_daily", "facility_patient_daily", "affiliation_links",
    "drug_monthly", "issuance", "peak_day", "registration_totals", "signups_daily",
    "issuers_monthly", "activity_span",
)
DIMENSION_TABLES = ("dim_date", "dim_state", "dim_doc_type", "dim_prescriber", "dim_specialty", "dim_facility")
SNAPSHOT_TABLES = (
    "snap_prescriber_type", "snap_prescriber_patients", "snap_institution", "snap_specialty",
    "snap_specialty_workforce", "snap_drug_top", "snap_serial_pool",
)
MART_TABLES = DIMENSION_TABLES + FACT_TABLES + SNAPSHOT_TABLES
CONFORMED_TABLE = "conformed_documents"  # conformed documents written once per build


class Mart:
    """Lazily built mart tables over one set of source tables."""

    def __init__(self, spark: SparkSession, source_dir: str, stored=None, check: bool = True):
        self.spark = spark
        self.src = Sources(spark, source_dir, check=check)
        self.stored = stored
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            df = None
            if self.stored is not None and name in MART_TABLES:
                df = self.stored.read_latest(name)
            self._memo[name] = df if df is not None else build()
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def set(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for a table from now on (for instance a freshly published copy)."""
        self._memo[name] = df

    # conformed documents -------------------------------------------------
    def conformed(self, keep: tuple[str, ...] = (), patient: bool = False, by_id: bool = False) -> DataFrame:
        """Conformed documents with only the raw columns ``keep`` and, if asked, the patient.

        De-duplication compares whole rows, so each fact asks only for the columns
        it needs and the scan stays pruned. Once :meth:`set` has given a
        materialised copy (``enriched``), every variant is a projection of it.
        """
        if "enriched" not in self._memo and self.stored is not None:
            published = self.stored.read_latest(CONFORMED_TABLE)
            if published is not None:
                self._memo["enriched"] = published
        if "enriched" in self._memo:
            e = self._memo["enriched"]
            wanted = (*enrich.ENRICHED_COLUMNS, "issued_at", *keep)
            return e.select(*[c for c in e.columns if c in wanted and (patient or c != "patient_id")])
        key = f"conformed:{','.join(keep)}:{patient}:{by_id}"
        return self._get(key, lambda: enrich.enrich_documents(
            self.src.document, self.src.visit, self.src.affiliation, self.src.facility,
            self.src.care_link if patient else None, keep=keep, by_id=by_id,
        ))

    @property
    def enriched(self) -> DataFrame:
        """Conformed documents with patient and raw labels (see :func:`enrich.enrich_documents`)."""
        return self._get("enriched", lambda: enrich.enrich_documents(
            self.src.document, self.src.visit, self.src.affiliation, self.src.facility, self.src.care_link,
            keep=("channel", "app_version", "qr_code"),
        ))

    # dimensions ----------------------------------------------------------
    @property
    def dim_date(self):
        return self._get("dim_date", lambda: dims.dim_date(self.spark, None, self.src.document))

    @property
    def dim_state(self):
        return self._get("dim_state", lambda: dims.dim_state(self.src.state))

    @property
    def dim_doc_type(self):
        return self._get("dim_doc_type", lambda: dims.dim_doc_type(self.src.document))

    @property
    def dim_prescriber(self):
        return self._get("dim_prescriber", lambda: dims.dim_prescriber(self.src.prescriber, self.src.person))

    @property
    def dim_specialty(self):
        return self._get("dim_specialty", lambda: dims.dim_specialty(self.src.specialty))

    @property
    def dim_facility(self):
        return self._get("dim_facility", lambda: dims.dim_facility(self.src.facility, self.src.person))

    # facts -----------------------------------------------------------------
    @property
    def docs_daily(self):
        return self._get("docs_daily", lambda: facts.docs_daily(self.conformed()))

    @property
    def channel_daily(self):
        return self._get("channel_daily", lambda: facts.channel_daily(self.conformed(("channel",))))

    @property
    def version_daily(self):
        return self._get("version_daily", lambda: facts.version_daily(self.conformed(("app_version",))))

    @property
    def prescriber_daily(self):
        return self._get("prescriber_daily", lambda: facts.prescriber_daily(self.conformed()))

    @property
    def prescriber_type_daily(self):
        return self._get("prescriber_type_daily", lambda: facts.prescriber_type_daily(self.conformed()))

    @property
    def specialty_daily(self):
        return self._get("specialty_daily", lambda: facts.specialty_daily(self.prescriber_daily, self.src.specialty))

    @property
    def prescriber_patient_daily(self):
        return self._get("prescriber_patient_daily", lambda: facts.prescriber_patient_daily(self.conformed(patient=True)))

    @property
    def facility_patient_daily(self):
        return self._get("facility_patient_daily", lambda: facts.facility_patient_daily(self.conformed(patient=True)))

    @property
    def affiliation_links(self):
        return self._get("affiliation_links", lambda: facts.affiliation_links(self.src.affiliation))

    @property
    def drug_monthly(self):
        return self._get("drug_monthly", lambda: facts.drug_monthly(
            self.conformed(), self.src.item, self.src.drug))

    @property
    def issuance(self):
        return self._get("issuance", lambda: facts.issuance(self.conformed(("qr_code",))))

    @property
    def issuance_by_id(self):
        """The issuance rows with neighbouring ids in one task, as the published table is written."""
        return self._get("issuance_by_id", lambda: facts.issuance(self.conformed(("qr_code",), by_id=True)))

    @property
    def peak_day(self):
        return self._get("peak_day", lambda: facts.peak_day(self.conformed(), self.prescriber_patient_daily))

    @property
    def registration_totals(self):
        return self._get("registration_totals", lambda: facts.registration_totals(
            self.src.prescriber, self.src.person))

    @property
    def signups_daily(self):
        return self._get("signups_daily", lambda: facts.signups_daily(
            self.src.prescriber, self.src.person, self.prescriber_daily))

    @property
    def issuers_monthly(self):
        return self._get("issuers_monthly", lambda: facts.issuers_monthly(
            self.prescriber_daily, self.src.prescriber))

    @property
    def activity_span(self):
        return self._get("activity_span", lambda: facts.activity_span(self.prescriber_daily, self.src.prescriber))

    # snapshots -------------------------------------------------------------
    @property
    def snap_prescriber_type(self):
        return self._get("snap_prescriber_type", lambda: snapshots.snap_prescriber_type(self.prescriber_type_daily))

    @property
    def snap_prescriber_patients(self):
        return self._get("snap_prescriber_patients",
                         lambda: snapshots.snap_prescriber_patients(self.prescriber_patient_daily))

    @property
    def snap_institution(self):
        return self._get("snap_institution", lambda: snapshots.snap_institution(
            self.facility_patient_daily, self.src.facility, self.src.person, self.affiliation_links))

    @property
    def snap_specialty(self):
        return self._get("snap_specialty", lambda: snapshots.snap_specialty(self.specialty_daily))

    @property
    def snap_specialty_workforce(self):
        return self._get("snap_specialty_workforce", lambda: snapshots.snap_specialty_workforce(
            self.specialty_daily, self.src.specialty, self.src.prescriber))

    @property
    def snap_drug_top(self):
        return self._get("snap_drug_top", lambda: snapshots.snap_drug_top(self.drug_monthly))

    @property
    def snap_serial_pool(self):
        return self._get("snap_serial_pool", lambda: snapshots.snap_serial_pool(
            self.src.serial, self.src.prescriber))
