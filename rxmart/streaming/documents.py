"""Streaming jobs over the document table read as a stream of files.

Both jobs upsert each micro-batch by ``doc_id`` into a table kept in id ranges, so a document
counts once however often and however late it arrives, and a later signature replaces the
earlier row. The daily counts are kept per id range too: a batch counts the ranges it touched
anew and sums all ranges up. Every step replaces whole ranges, so a batch replayed after a
restart leaves the tables as they were, and no state grows inside the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxmart.config import warehouse_root
from rxmart.functions import labels as L
from rxmart.operators.enrich import conformed_visits
from rxmart.operators.tables import PartitionedTable, TableStore, upsert
from rxmart.plans import loads
from rxmart.sources.readers import Sources, table_path
from rxmart.sources.schemas import SOURCE_SCHEMAS

COUNTED_SCHEMA = "doc_id bigint, day date, state string, doc_type_id int, signed boolean, cancelled boolean"
COUNTS_SCHEMA = "day date, state string, doc_type_id int, docs bigint, signed bigint, cancelled bigint"
DOCS_DAILY_KEYS = ["day", "state", "doc_type_id"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a one-file glob.

    The stream source lists a folder for new files; a table stored as one file
    is matched through a glob that only that file satisfies.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, _, tail = path.rpartition("/")
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def document_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The document table (a Parquet file or folder of files) as a stream, with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["rx_document"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _conform(docs: DataFrame, visits: DataFrame) -> DataFrame:
    return docs.join(visits, "visit_id", "left").select(
        "doc_id", F.to_date("issued_at").alias("day"), "issued_at", "doc_type_id",
        L.document_state("facility_state").alias("state"), "prescriber_id", "facility_id",
        L.is_yes("signed_flag").alias("signed"), L.is_yes("cancelled_flag").alias("cancelled"), "qr_code",
    )


def latest_rows(batch: DataFrame) -> DataFrame:
    """One row per document of a batch: a signed or cancelled row before one that is not yet."""
    others = [c for c in batch.columns if c != "doc_id"]
    best = F.max(F.struct(L.is_yes("signed_flag").alias("_signed"), L.is_yes("cancelled_flag").alias("_cancelled"), *others))
    return batch.groupBy("doc_id").agg(best.alias("_row")).select("doc_id", *[f"_row.{c}" for c in others]).select(*batch.columns)


def conformed_batch(batch: DataFrame, visits: DataFrame) -> DataFrame:
    """A batch's documents, conformed with the visits that they name."""
    rows = latest_rows(batch)
    return _conform(rows, visits.join(rows.select("visit_id").distinct(), "visit_id", "left_semi"))


def _touched(rows: DataFrame) -> set[int]:
    return {r[0] for r in loads.with_id_bucket(rows).select(loads.ID_BUCKET).distinct().collect()}


def _merged(table: PartitionedTable, rows: DataFrame, touched: set[int], schema: str) -> DataFrame:
    """The rows of the touched id ranges after the upsert."""
    old = table.read(parts=[k for k in table.manifest() if k in touched], schema=schema)
    return rows if old is None else upsert(old, rows, ["doc_id"])


def _upsert_daily_batch(store: TableStore, visits: DataFrame):
    documents = PartitionedTable(store, "stream_documents", loads.ID_BUCKET)
    counts = PartitionedTable(store, "docs_daily_by_range", loads.ID_BUCKET)

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = _touched(batch)
        if not touched:
            return
        rows = conformed_batch(batch, visits).select("doc_id", "day", "state", "doc_type_id", "signed", "cancelled")
        documents.write(loads.with_id_bucket(_merged(documents, rows, touched, COUNTED_SCHEMA)), keep=lambda k: k not in touched)
        now = loads.with_id_bucket(documents.read(parts=sorted(touched), schema=COUNTED_SCHEMA))
        counted = now.groupBy(loads.ID_BUCKET, *DOCS_DAILY_KEYS).agg(
            F.count("*").alias("docs"), F.count_if("signed").alias("signed"), F.count_if("cancelled").alias("cancelled"))
        counts.write(counted, keep=lambda k: k not in touched)
        totals = counts.read(schema=COUNTS_SCHEMA).groupBy(*DOCS_DAILY_KEYS).agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("docs", "signed", "cancelled")])
        store.publish("docs_daily", totals)
    return write


def _upsert_issuance_batch(store: TableStore, visits: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = conformed_batch(batch, visits).where(F.col("prescriber_id").isNotNull()).select(
            "doc_id", "day", "issued_at", "prescriber_id", "state", "doc_type_id", "facility_id", "signed",
            "cancelled", L.blank_to_null("qr_code").alias("qr_code"),
        )
        if touched := _touched(rows):
            merged = _merged(loads.issuance_table(store), rows, touched, loads.ISSUANCE_SCHEMA)
            loads.publish_issuance(store, merged, keep=lambda k: k not in touched)
    return write


def _start(docs: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_docs_daily(store: TableStore, docs: DataFrame, visits: DataFrame, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep ``docs_daily`` current: a late or changed document corrects its own past day."""
    return _start(docs, _upsert_daily_batch(store, visits), checkpoint, available_now)


def start_issuance_upsert(store: TableStore, docs: DataFrame, visits: DataFrame, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the issuance table current by upserting streamed documents by doc_id."""
    return _start(docs, _upsert_issuance_batch(store, visits), checkpoint, available_now)


def _static_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return conformed_visits(s.visit, s.affiliation, s.facility)


def _run(spark: SparkSession, source_dir: str, name: str, start) -> DataFrame:
    root = f"{warehouse_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, root)
    docs = document_stream(spark, stream_path(spark, table_path(source_dir, "rx_document")))
    # Every micro-batch reads the conformed visits: write them once to the shared folder.
    visits = store.replace_table("conformed_visits", _static_visits(spark, source_dir))
    start(store, docs, visits, f"{root}/_checkpoint").awaitTermination()
    out = store.read_latest(name)
    if out is None:
        raise RuntimeError(f"stream {name} wrote nothing")
    return out


def stream_docs_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the document table as a stream until it is consumed; return the daily counts."""
    return _run(spark, source_dir, "docs_daily", start_docs_daily)


def stream_issuance_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the document table as a stream until it is consumed; return the issuance table."""
    return _run(spark, source_dir, "issuance", start_issuance_upsert)
