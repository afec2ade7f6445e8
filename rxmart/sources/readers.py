"""Reading the source tables: declared schemas, schema checks and id-range batch plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A stored source table lacks a declared column or stores it with another type."""


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def stored_schema(spark: SparkSession, source_dir: str, table: str) -> T.StructType:
    """Schema as stored in the Parquet footers (no data is scanned)."""
    return spark.read.parquet(table_path(source_dir, table)).schema


def schema_problems(declared: T.StructType, stored: T.StructType) -> list[str]:
    """Declared columns missing from the stored table or stored with another type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found != field.dataType:
            problems.append(f"{field.name}: {found.simpleString()} != {field.dataType.simpleString()}")
    return problems


def read_source(
    spark: SparkSession,
    source_dir: str,
    table: str,
    columns: list[str] | None = None,
    check: bool = True,
) -> DataFrame:
    """Read a source table with its declared schema, optionally only some columns.

    With ``check`` the stored schema is compared with the declared one first and a
    mismatch raises :class:`SchemaMismatch`, so that no later job is fed a table it
    would misread. Selecting columns lets the Parquet scan prune the rest.
    """
    declared = SOURCE_SCHEMAS[table]
    if check:
        problems = schema_problems(declared, stored_schema(spark, source_dir, table))
        if problems:
            raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    df = spark.read.schema(declared).parquet(table_path(source_dir, table))
    if columns is not None:
        df = df.select(*columns)
    return df


class Sources:
    """The source tables of one extract, read lazily and checked once each."""

    def __init__(self, spark: SparkSession, source_dir: str, check: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.check = check
        self._checked: set[str] = set()

    def table(self, name: str) -> DataFrame:
        check = self.check and name not in self._checked
        df = read_source(self.spark, self.source_dir, name, check=check)
        self._checked.add(name)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        key = "rx_" + name
        if key in SOURCE_SCHEMAS:
            return self.table(key)
        raise AttributeError(name)


def check_source_schemas(spark: SparkSession, source_dir: str) -> None:
    """Raise :class:`SchemaMismatch` naming every source table whose stored schema does not match."""
    bad = []
    for table in SOURCE_TABLES:
        problems = schema_problems(SOURCE_SCHEMAS[table], stored_schema(spark, source_dir, table))
        if problems:
            bad.append(f"{table} ({'; '.join(problems)})")
    if bad:
        raise SchemaMismatch("source schema mismatch: " + ", ".join(bad))


def read_sources_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: rows stored, declared column count and whether the schema matches.

    Rows are counted by one Spark job over all twelve tables (a union of global
    counts); a mismatching table is reported without being read with the wrong schema.
    """
    parts = []
    for table in SOURCE_TABLES:
        declared = SOURCE_SCHEMAS[table]
        ok = not schema_problems(declared, stored_schema(spark, source_dir, table))
        raw = spark.read.parquet(table_path(source_dir, table))
        parts.append(
            raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(table).alias("table_name"),
                F.col("rows_read").cast("bigint").alias("rows_read"),
                F.lit(len(declared.fields)).cast("int").alias("columns_read"),
                F.lit(ok).alias("schema_ok"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def id_bounds(documents: DataFrame, key: str = "doc_id") -> tuple[int | None, int | None]:
    """Lowest and highest key, as two scalars (one global aggregate)."""
    row = documents.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def key_ranges(documents: DataFrame, batch_size: int = 2_000_000, key: str = "doc_id") -> DataFrame:
    """Consecutive inclusive id ranges of ``batch_size`` ids from the lowest to the highest key.

    Each range carries the number of distinct keys in it; empty ranges are kept.
    Only the two bounds reach the driver; the ranges are generated with
    ``spark.range`` and the counts come from one grouped aggregate (partial counts
    per batch are combined map-side, so a dense batch does not overload a task).
    """
    spark = documents.sparkSession
    lo, hi = id_bounds(documents, key)
    schema = "batch_no int, id_from bigint, id_to bigint, documents bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    n = (hi - lo) // batch_size + 1
    ranges = spark.range(0, n).select(
        F.col("id").cast("int").alias("batch_no"),
        (F.lit(lo) + F.col("id") * F.lit(batch_size)).alias("id_from"),
        F.least(F.lit(lo) + (F.col("id") + 1) * F.lit(batch_size) - 1, F.lit(hi)).alias("id_to"),
    )
    counts = (
        documents.select(key).distinct()
        .groupBy(F.floor((F.col(key) - F.lit(lo)) / F.lit(batch_size)).cast("int").alias("batch_no"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    return (
        ranges.join(counts, "batch_no", "left")
        .select("batch_no", "id_from", "id_to", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))
    )


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    columns: list[str] | None = None,
    key: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """Read an operational table straight from its database, in parallel id ranges.

    ``key`` and ``bounds`` split the read into ``partitions`` range queries (the
    same id-range batching as :func:`key_ranges`), so no single connection streams
    the whole table; ``columns`` limits the select list, so wide columns stay in
    the database. The result carries the declared schema's column names and types.
    """
    reader = spark.read.option("fetchsize", "50000")
    if key is not None and bounds is not None:
        df = reader.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                         numPartitions=partitions, properties=properties)
    else:
        df = reader.jdbc(url, table, properties=properties)
    declared = SOURCE_SCHEMAS.get(table)
    if declared is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    if columns is not None:
        df = df.select(*columns)
    return df
