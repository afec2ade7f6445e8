"""Ingest of the national registered-products CSV (the drug registry).

The file is Latin-1, ``;``-separated, ``"``-quoted, with a header. Every text
field is trimmed of surrounding whitespace (missing values become ``''``) and the
two date fields are parsed by trying, in order, day/month/year, ``MMyyyy``
(a five-digit month-year is left-padded) and month/year; anything else is NULL.
The registry table is replaced as a whole on every load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.sources.lookups import named_columns

# Header names of the registry file with the mart column each one fills.
REGISTRY_FIELDS = (
    ("TIPO_PRODUTO", "product_type"),
    ("NOME_PRODUTO", "product_name"),
    ("DATA_FINALIZACAO_PROCESSO", "process_finished_on"),
    ("CATEGORIA_REGULATORIA", "regulatory_category"),
    ("NUMERO_REGISTRO_PRODUTO", "registration_no"),
    ("DATA_VENCIMENTO_REGISTRO", "registration_expires_on"),
    ("NUMERO_PROCESSO", "process_no"),
    ("CLASSE_TERAPEUTICA", "therapeutic_class"),
    ("EMPRESA_DETENTORA_REGISTRO", "holder_company"),
    ("SITUACAO_REGISTRO", "registration_status"),
    ("PRINCIPIO_ATIVO", "active_ingredient"),
)
DATE_FIELDS = ("DATA_FINALIZACAO_PROCESSO", "DATA_VENCIMENTO_REGISTRO")


def strip_text(c: Column) -> Column:
    """Surrounding whitespace of any kind (tabs, no-break spaces) removed; NULL becomes ``''``."""
    return F.coalesce(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit(""))


def parse_registry_date(c: Column) -> Column:
    """A registry date in one of its accepted forms, or NULL."""
    s = strip_text(c)
    padded = F.when(F.length(s) == 5, F.concat(F.lit("0"), s)).otherwise(s)
    return F.coalesce(
        F.try_to_date(s, "d/M/yyyy"),
        F.when(F.length(padded) == 6, F.try_to_date(padded, "MMyyyy")),
        F.try_to_date(s, "M/yyyy"),
    )


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The registry's columns, found by the file's header, every column as text."""
    rows = spark.read.csv(path, header=True, sep=";", encoding="ISO-8859-1", quote='"', escape='"', multiLine=True)
    return named_columns(rows, [name for name, _ in REGISTRY_FIELDS], path)


def conform_registry(raw: DataFrame) -> DataFrame:
    """Trimmed text fields and parsed dates, with a load time stamp."""
    cols = []
    for name, out in REGISTRY_FIELDS:
        c = F.col(f"`{name}`")
        cols.append((parse_registry_date(c) if name in DATE_FIELDS else strip_text(c)).alias(out))
    return raw.select(*cols, F.current_timestamp().alias("loaded_at"))


def ingest_drug_registry(spark: SparkSession, path: str, store=None) -> DataFrame:
    """Read, conform and (with a store) publish the registry as a new table version."""
    rows = conform_registry(read_registry_csv(spark, path))
    if store is None:
        return rows
    return store.replace_table("drug_registry", rows)
