"""Write small hand-made source tables to a scratch folder, with the declared schemas.

Every row the tests build with these helpers is made up for the tests (names, ids, flags, times).
"""

from __future__ import annotations

import datetime as dt
import uuid

from rxmart.sources.schemas import SOURCE_SCHEMAS

D = dt.date
T = dt.datetime


def write_sources(spark, root, tables: dict[str, list[tuple]]) -> str:
    """Every source table under a new folder; tables not given are written empty."""
    folder = f"{root}/src-{uuid.uuid4().hex[:8]}"
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def doc(doc_id, visit_id, issued_at, doc_type_id=1, signed="S", cancelled="N", channel=None,
        app_version=None, qr=None):
    return (doc_id, visit_id, doc_type_id, issued_at, signed, cancelled, channel, app_version, qr)
