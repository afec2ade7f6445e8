"""Declared schemas of the operational source tables.

Every source is read with the schema below, never an inferred one. Ids are
``bigint`` except ``doc_type_id`` (``int``); ``issued_at`` is a timestamp without
time zone; dates are ``date``; everything else is text. The first column of each
table is its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "rx_document": _schema(
        ("doc_id", L), ("visit_id", L), ("doc_type_id", I), ("issued_at", TS),
        ("signed_flag", S), ("cancelled_flag", S), ("channel", S), ("app_version", S),
        ("qr_code", S),
    ),
    "rx_visit": _schema(("visit_id", L), ("affiliation_id", L), ("care_link_id", L)),
    "rx_care_link": _schema(("care_link_id", L), ("patient_id", L)),
    "rx_affiliation": _schema(
        ("affiliation_id", L), ("prescriber_id", L), ("facility_id", L),
        ("active_flag", S), ("registered_on", D),
    ),
    "rx_facility": _schema(("facility_id", L), ("state", S), ("registry_code", S)),
    "rx_prescriber": _schema(
        ("prescriber_id", L), ("licence_no", S), ("state", S), ("status", S),
        ("licence_kind", S), ("person_id", L),
    ),
    "rx_person": _schema(
        ("person_id", L), ("name", S), ("tax_id", S), ("terms_accepted_on", D),
    ),
    "rx_specialty": _schema(
        ("specialty_id", L), ("prescriber_id", L), ("specialty", S),
        ("registration_no", S), ("active_flag", S),
    ),
    "rx_item": _schema(("rx_item_id", L), ("doc_id", L), ("drug_id", L)),
    "rx_drug": _schema(("drug_id", L), ("drug_text", S)),
    "rx_serial": _schema(
        ("serial_id", L), ("serial_no", S), ("prescriber_id", L), ("doc_type_id", I),
        ("serial_status", S),
    ),
    "rx_state": _schema(
        ("state", S), ("state_name", S), ("region", S), ("population", L),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables whose key may repeat, as exact copies of a whole row (overlapping extracts).
COPIED_ROW_TABLES = frozenset({"rx_document", "rx_item"})


def key_column(table: str) -> str:
    """The key of a source table: its first column."""
    return SOURCE_SCHEMAS[table].fields[0].name


# Document types that draw on the reserved serial-number pool.
NUMBERED_DOC_TYPES: tuple[int, ...] = (5, 6, 18, 19, 20, 22)
