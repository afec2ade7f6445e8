"""Conformance: every document tied to its day, state, prescriber, facility and patient.

The link chain is document → visit → affiliation → facility, and visit → care link.
Any missing or dangling step leaves the later values NULL; orphans are kept.

Join order is chosen for scale. The small link tables are conformed first
(affiliation ⟕ facility), then attached to visits, and only then do documents
join the conformed visits, so the document-sized data is shuffled once on
``visit_id``. A single visit (an integration account) can carry a large share of
all documents; that join is a left join with a unique right side, which adaptive
execution splits when a partition is skewed. Broadcast decisions for the
dimension-sized sides are left to adaptive execution, which measures them at run
time instead of trusting a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions import labels as L

ID_RANGE = 250_000  # neighbouring document ids kept in one task

def dedup_documents(document: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``doc_id``, keeping ``columns`` (all by default).

    Repeated rows are exact copies, so a whole-row ``distinct`` keeps one of each:
    a hash aggregate with map-side combine that spreads evenly over all columns,
    where a first-per-key de-duplication would sort every document.
    """
    cols = list(columns) if columns else document.columns
    return document.select(*cols).distinct()


def conformed_affiliations(affiliation: DataFrame, facility: DataFrame) -> DataFrame:
    """Affiliation rows with their facility's document state and whether the facility exists."""
    fac = facility.select(
        "facility_id",
        F.lit(True).alias("facility_found"),
        F.col("state").alias("facility_state"),
    )
    return (
        affiliation.select("affiliation_id", "prescriber_id", "facility_id")
        .join(fac, "facility_id", "left")
        .select(
            "affiliation_id", "prescriber_id", "facility_id",
            F.coalesce("facility_found", F.lit(False)).alias("facility_found"),
            "facility_state",
        )
    )


def conformed_visits(
    visit: DataFrame,
    affiliation: DataFrame,
    facility: DataFrame,
    care_link: DataFrame | None = None,
) -> DataFrame:
    """Visits with prescriber, facility, facility state and (optionally) patient."""
    aff = conformed_affiliations(affiliation, facility)
    v = visit.select("visit_id", "affiliation_id", "care_link_id").join(aff, "affiliation_id", "left")
    cols = ["visit_id", "prescriber_id", "facility_id", "facility_found", "facility_state"]
    if care_link is not None:
        v = v.join(care_link.select("care_link_id", "patient_id"), "care_link_id", "left")
        cols.append("patient_id")
    return v.select(*cols)


def join_visits_by_id(document: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct documents with their visit's columns, neighbouring ids in one task.

    Long columns such as the QR code travel once: documents are shuffled by id range, where copies meet, while only
    their two ids fetch the visit's columns and follow. The rows can then be written by id without another shuffle.
    """
    ids = ["doc_id", "visit_id"]
    documents = document.select(*ids, F.struct(*[c for c in document.columns if c not in ids]).alias("document"))
    links = document.select(*ids).join(visits, "visit_id").select(
        *ids, F.struct(*[c for c in visits.columns if c not in ids]).alias("link"))
    return (
        documents.unionByName(links, allowMissingColumns=True)
        .withColumn("id_range", F.floor(F.col("doc_id") / F.lit(ID_RANGE))).repartition("id_range")
        .groupBy("id_range", *ids)
        .agg(F.collect_set("document").alias("documents"), F.first("link", ignorenulls=True).alias("link"))
        .select(*ids, "link.*", F.inline("documents"))
    )


def enrich_documents(
    document: DataFrame,
    visit: DataFrame,
    affiliation: DataFrame,
    facility: DataFrame,
    care_link: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    by_id: bool = False,
) -> DataFrame:
    """One row per document with day, state, prescriber, facility, patient and flags.

    ``keep`` names raw document columns to carry along (labels, QR code, time).
    Without a care-link table the patient is left out, which saves a join for
    facts that do not need it. ``by_id`` keeps neighbouring ids in one task, for tables
    that are written by id (see :func:`join_visits_by_id`).
    """
    columns = ("doc_id", "visit_id", "doc_type_id", "issued_at", "signed_flag", "cancelled_flag", *keep)
    visits = conformed_visits(visit, affiliation, facility, care_link)
    if by_id:
        joined = join_visits_by_id(document.select(*columns), visits)
    else:
        joined = dedup_documents(document, columns).join(visits, "visit_id", "left")
    out = joined.select(
        "doc_id",
        F.to_date("issued_at").alias("day"),
        "doc_type_id",
        L.document_state("facility_state").alias("state"),
        "prescriber_id",
        "facility_id",
        F.coalesce("facility_found", F.lit(False)).alias("facility_found"),
        *(["patient_id"] if care_link is not None else []),
        L.is_yes("signed_flag").alias("signed"),
        L.is_yes("cancelled_flag").alias("cancelled"),
        "issued_at",
        *keep,
    )
    return out


ENRICHED_COLUMNS = (
    "doc_id", "day", "doc_type_id", "state", "prescriber_id", "facility_id",
    "facility_found", "patient_id", "signed", "cancelled",
)


def conform_document_labels(document: DataFrame) -> DataFrame:
    """Version, channel, flags and QR code conformed to the mart's unknown and default values."""
    return dedup_documents(
        document, ("doc_id", "app_version", "channel", "signed_flag", "cancelled_flag", "qr_code")
    ).select(
        "doc_id",
        L.trimmed_or_unknown("app_version").alias("app_version"),
        L.channel_label("channel").alias("channel"),
        L.flag_or_no("signed_flag").alias("signed_flag"),
        L.flag_or_no("cancelled_flag").alias("cancelled_flag"),
        L.blank_to_null("qr_code").alias("qr_code"),
    )


def normalize_drug_text(drug: DataFrame) -> DataFrame:
    """Every drug entry with its normalised label (see :func:`labels.normalized_drug`)."""
    return drug.select("drug_id", L.normalized_drug("drug_text").alias("drug"))


def institution_keys(facility: DataFrame) -> DataFrame:
    """Every facility with its institution key (registry code, else ``UNIT:<id>``)."""
    return facility.select("facility_id", L.institution_key("registry_code", "facility_id").alias("institution_key"))


class InvalidInstitutionKey(ValueError):
    """An institution key that is neither a facility key, a prefixed code nor all digits."""


def parse_institution_key(key: str) -> tuple[str, str]:
    """``('facility', id)`` or ``('code', code)`` for a valid key; raises otherwise."""
    if key is None:
        raise InvalidInstitutionKey("empty institution key")
    if key.startswith(L.INSTITUTION_UNIT_PREFIX):
        digits = key[len(L.INSTITUTION_UNIT_PREFIX):]
        if digits.isascii() and digits.isdigit():
            return "facility", digits
        raise InvalidInstitutionKey(f"bad facility key: {key!r}")
    if key.startswith(L.INSTITUTION_CODE_PREFIX):
        code = key[len(L.INSTITUTION_CODE_PREFIX):]
        if code:
            return "code", code
        raise InvalidInstitutionKey(f"empty registry code: {key!r}")
    if key and key.isascii() and key.isdigit():
        return "code", key
    raise InvalidInstitutionKey(f"not an institution key: {key!r}")


def select_institution(facility: DataFrame, key: str) -> DataFrame:
    """Member facilities of an institution key: facility id, state and registry code as stored.

    ``UNIT:<digits>`` selects one facility; ``CODE:<code>`` or an all-digit key
    selects every facility whose registry code equals the code exactly. Any other
    key raises :class:`InvalidInstitutionKey`.
    """
    kind, value = parse_institution_key(key)
    if kind == "facility":
        cond = F.col("facility_id") == F.lit(int(value))
    else:
        cond = F.col("registry_code") == F.lit(value)
    return facility.where(cond).select("facility_id", "state", "registry_code")
