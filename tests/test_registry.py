"""Registry CSV ingest: Latin-1 round trip, trimming and the accepted date forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxmart.sources import registry
from rxmart.sources.lookups import load_lookup


def test_registry_dates(spark):
    cases = [("1/2/2020", dt.date(2020, 2, 1)), ("122020", dt.date(2020, 12, 1)), ("12020", dt.date(2020, 1, 1)),
             ("1/2020", dt.date(2020, 1, 1)), ("31/02/2020", None), ("", None), (" 5/3/2021\t", dt.date(2021, 3, 5)),
             ("junk", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.d for r in df.select(registry.parse_registry_date(F.col("s")).alias("d")).collect()]
    assert got == [want for _, want in cases]


def test_registry_csv_round_trip(spark, tmp_path):
    # Made-up registry lines for the test: padded, accented and quoted text, in Latin-1.
    header = ";".join(f'"{name}"' for name, _ in registry.REGISTRY_FIELDS)
    line = ";".join(['"MEDICAMENTO"', '"  Ácido fólico\t"', '"1/2/2020"', '"GENÉRICO"', '"123"', '"122020"',
                     '"P1"', '""', '"Empresa; Ltda"', '"VÁLIDO"', '" ÁCIDO "'])
    path = tmp_path / "registry.csv"
    path.write_bytes((header + "\n" + line + "\n").encode("latin-1"))
    row = registry.ingest_drug_registry(spark, str(path)).first()
    assert row.product_name == "Ácido fólico" and row.holder_company == "Empresa; Ltda"
    assert row.process_finished_on == dt.date(2020, 2, 1) and row.registration_expires_on == dt.date(2020, 12, 1)
    assert row.therapeutic_class == "" and row.active_ingredient == "ÁCIDO"


def test_lookup_keeps_existing_values(spark):
    existing = spark.createDataFrame([("A", "cat1")], "ingredient string, category string")
    seed = spark.createDataFrame([("A", "changed"), ("B", "cat2"), ("B", "cat0")], "ingredient string, category string")
    out = sorted(map(tuple, load_lookup(existing, seed, "ingredient").collect()))
    assert out == [("A", "cat1"), ("B", "cat0")]


def test_columns_are_found_by_their_header(spark, tmp_path):
    names = [name for name, _ in registry.REGISTRY_FIELDS]
    file = tmp_path / "registry.csv"
    file.write_text(";".join(reversed(names)) + "\n" + ";".join(f"x{n}" for n in reversed(names)) + "\n", encoding="latin-1")
    row = registry.read_registry_csv(spark, str(file)).first()
    assert row.asDict() == {n: f"x{n}" for n in names}
    file.write_text(";".join(names[1:]) + "\n", encoding="latin-1")
    with pytest.raises(ValueError, match=names[0]):
        registry.read_registry_csv(spark, str(file))
