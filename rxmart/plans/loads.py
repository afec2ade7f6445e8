"""Load jobs: the nightly mart build, the incremental issuance load and the refresh steps.

All jobs publish through :class:`~rxmart.operators.tables.TableStore`, so a job
that stops midway leaves the previous versions in place and a rerun reaches the
same tables. Conformed documents are written once per build to the shared
warehouse and read back, which cuts the lineage of the large joins: every fact
reads the materialised rows, and losing an executor never recomputes the joins.
"""

from __future__ import annotations

from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.config import warehouse_root
from rxmart.functions import labels as L
from rxmart.operators import enrich, facts, quality
from rxmart.operators.tables import PartitionedTable, TableStore, append_new, merge_partials, union_all, upsert
from rxmart.plans.mart import CONFORMED_TABLE, DIMENSION_TABLES, SNAPSHOT_TABLES, Mart
from rxmart.sources import readers

BATCH_SIZE = 2_000_000   # ids per loader batch
LOOKBACK_BATCHES = 2     # batches re-read by the incremental issuance load
ID_BUCKET = "id_bucket"  # partition column of the issuance table: doc_id div BATCH_SIZE

DOCUMENT_FACTS = (
    "docs_daily", "channel_daily", "version_daily", "prescriber_daily", "prescriber_type_daily",
    "specialty_daily", "prescriber_patient_daily", "facility_patient_daily", "affiliation_links", "drug_monthly",
)
PRESCRIBER_FACTS = ("registration_totals", "signups_daily", "issuers_monthly", "activity_span")
ADDITIVE_KEYS = {
    "docs_daily": ["day", "state", "doc_type_id"],
    "channel_daily": ["day", "state", "channel"],
    "version_daily": ["day", "state", "app_version"],
    "prescriber_daily": ["day", "state", "prescriber_id"],
    "prescriber_type_daily": ["day", "state", "prescriber_id", "doc_type_id"],
}


def store_for(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def _summary(spark: SparkSession, published: list[tuple[str, str]]) -> DataFrame:
    """Row counts of the published versions, one row per table."""
    def rows_of(name: str, path: str) -> DataFrame:
        if name == "issuance":
            return PartitionedTable(TableStore(spark, path.rsplit("/", 1)[0]), name, ID_BUCKET).read(
                schema=ISSUANCE_SCHEMA)
        return spark.read.parquet(path)
    parts = [rows_of(name, path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(path).alias("version")) for name, path in published]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# issuance ----------------------------------------------------------------------

ISSUANCE_SCHEMA = (
    "doc_id bigint, day date, issued_at timestamp_ntz, prescriber_id bigint, state string, doc_type_id int, "
    "facility_id bigint, signed boolean, cancelled boolean, qr_code string"
)


def with_id_bucket(df: DataFrame) -> DataFrame:
    """The issuance partition: ``doc_id div BATCH_SIZE`` (fixed, so partitions never move)."""
    return df.withColumn(ID_BUCKET, F.floor(F.col("doc_id") / F.lit(BATCH_SIZE)).cast("bigint"))


def issuance_table(store: TableStore) -> PartitionedTable:
    return PartitionedTable(store, "issuance", ID_BUCKET)


def read_issuance(store: TableStore) -> DataFrame | None:
    """The published issuance rows (without the partition column), or None before the first load."""
    return issuance_table(store).read(schema=ISSUANCE_SCHEMA)


def stage_issuance(store: TableStore, rows: DataFrame, clustered: bool = False) -> tuple[str, DataFrame]:
    """Write issuance rows by doc_id range without publishing them; return their folder and the written rows."""
    run_dir = issuance_table(store).stage(with_id_bucket(rows), sort_within=["prescriber_id", "day"], clustered=clustered)
    return run_dir, store.spark.read.schema(f"{ISSUANCE_SCHEMA}, {ID_BUCKET} bigint").parquet(run_dir).drop(ID_BUCKET)


def publish_issuance(store: TableStore, rows: DataFrame, check: bool = True, keep=None,
                     previous: dict[int, str] | None = None, clustered: bool = False) -> DataFrame:
    """Stage rows partitioned by doc_id range, check the issuance contract, then publish.

    The contract (no NULL key columns, no repeated doc_id) is checked on the
    staged files, so the rows are computed once; a violation raises before the
    manifest is written, leaving the published table unchanged. Rows are sorted by
    prescriber and day inside each file, so drill-downs on one prescriber skip
    most row groups. ``keep`` names the partitions of the previous version that
    stay (see :class:`PartitionedTable`). ``clustered`` rows come by id, as ``Mart.issuance_by_id``
    gives them, and are written without another shuffle.
    """
    run_dir, staged = stage_issuance(store, rows, clustered)
    if check:
        quality.assert_contract(quality.check_issuance_contract(staged), "issuance")
    issuance_table(store).commit(run_dir, keep=keep, previous=previous)
    return read_issuance(store)


def lookback_point(loaded_max: int, source_min: int, batch_size: int = BATCH_SIZE,
                   lookback: int = LOOKBACK_BATCHES) -> int:
    """First doc_id to re-read: the loaded maximum's batch start, ``lookback`` batches back."""
    return max(source_min, (loaded_max // batch_size) * batch_size - lookback * batch_size)


def load_issuance_incremental(store: TableStore, m: Mart, batch_size: int = BATCH_SIZE,
                              lookback: int = LOOKBACK_BATCHES) -> DataFrame:
    """Keep the issuance table current.

    Empty target: load every document. Otherwise re-read documents from the
    look-back point with the visits they name, replace target rows with the same
    doc_id, insert new ones and keep all other rows. Only the id-range partitions at or after the
    look-back point are rewritten; earlier partitions stay in place and the new
    manifest points at them, so a nightly run costs the look-back window, not the
    table. Only two scalars (the target's highest id and the source's lowest)
    reach the driver.
    """
    table = issuance_table(store)
    parts = table.manifest()
    # Partitions are id ranges, so the highest id sits in the highest partition.
    top = table.read(parts=[max(parts)], schema=ISSUANCE_SCHEMA, entries=parts) if parts else None
    loaded_max = None if top is None else top.agg(F.max("doc_id")).first()[0]
    if loaded_max is None:
        return publish_issuance(store, m.issuance_by_id, clustered=True)
    current = table.read(schema=ISSUANCE_SCHEMA, entries=parts)
    source_min = m.src.document.agg(F.min("doc_id")).first()[0]
    if source_min is None:
        return current
    point = lookback_point(loaded_max, source_min, batch_size, lookback)
    first_part = point // BATCH_SIZE
    s = m.src
    again = s.document.where(F.col("doc_id") >= F.lit(point))
    visits = s.visit.join(again.select("visit_id").distinct(), "visit_id", "left_semi")
    fresh = facts.issuance(enrich.enrich_documents(again, visits, s.affiliation, s.facility, None, keep=("qr_code",)))
    touched = [k for k in parts if k >= first_part]
    old = table.read(parts=touched, schema=ISSUANCE_SCHEMA, entries=parts) if touched else None
    rows = fresh if old is None else upsert(old, fresh, ["doc_id"])
    return publish_issuance(store, rows, keep=lambda k: k < first_part, previous=parts)


# document facts ------------------------------------------------------------------

def staged_partials(e: DataFrame, fact: str, batch_size: int = BATCH_SIZE, lo: int | None = None) -> DataFrame:
    """Per-batch partial counts of an additive fact (batch = doc_id range from the lowest id ``lo``).

    The batch number is one more grouping key of the same single-pass aggregate.
    """
    if lo is None:
        lo = e.agg(F.min("doc_id")).first()[0] or 0
    rows = e.withColumn("batch_no", F.floor((F.col("doc_id") - F.lit(lo)) / F.lit(batch_size)).cast("int"))
    if fact in ("prescriber_daily", "prescriber_type_daily"):
        rows = rows.where(F.col("prescriber_id").isNotNull())
    labels = {
        "channel": L.channel_label("channel").alias("channel"),
        "app_version": L.trimmed_or_unknown("app_version").alias("app_version"),
    }
    key_cols = [labels.get(k, F.col(k)) for k in ADDITIVE_KEYS[fact]]
    aggs = [F.count(F.lit(1)).alias("docs")]
    if fact == "docs_daily":
        aggs += [F.count_if("signed").alias("signed"), F.count_if("cancelled").alias("cancelled")]
    return rows.groupBy("batch_no", *key_cols).agg(*aggs)


def merge_partial_counts(store: TableStore, m: Mart, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Daily document counts computed per id batch, staged, then merged by key.

    Staging is partitioned by batch number; a replayed batch rewrites its own rows
    in a new staging version instead of adding to them, and the merge ignores
    repeated (batch, key) rows, so the result equals a single pass.
    """
    partials = staged_partials(m.conformed(), "docs_daily", batch_size)
    path = store.publish("docs_daily_partials", partials, partition_by=["batch_no"])
    staged = store.spark.read.parquet(path)
    return merge_partials(staged, ADDITIVE_KEYS["docs_daily"]).select(
        "day", "state", "doc_type_id", "docs", "signed", "cancelled")


def materialise_enriched(store: TableStore, m: Mart) -> None:
    """Write the conformed documents once, neighbouring ids together, and make the mart read them back."""
    path = store.publish(CONFORMED_TABLE, m.conformed(("channel", "app_version", "qr_code"), patient=True, by_id=True),
                         sort_within=["doc_id"])
    e = store.spark.read.parquet(path)
    m.set("enriched", e)


PARALLEL_JOBS = 4  # independent table writes submitted at once (Spark runs their tasks side by side)


def _publish_tables(store: TableStore, m: Mart, builds, parallel: int = PARALLEL_JOBS) -> list[tuple[str, str]]:
    """Publish independent tables, ``parallel`` Spark jobs at a time, then let the mart read them back.

    ``builds`` holds (name, build, sort_within) entries; ``build`` returns the
    table's DataFrame. The writes do not depend on each other, so submitting them
    from a few driver threads keeps the executors busy while small jobs start and
    finish; each write still publishes atomically on its own. After a failure no
    further write starts.
    """
    def run(entry):
        name, build, sort_within = entry
        return name, store.publish(name, build(), sort_within=sort_within)

    if parallel > 1 and len(builds) > 1:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            writes = [pool.submit(run, b) for b in builds]
            wait(writes, return_when=FIRST_EXCEPTION)
            pool.shutdown(cancel_futures=True)
            done = [w.result() for w in writes]
    else:
        done = [run(b) for b in builds]
    for name, path in done:
        m.set(name, store.spark.read.parquet(path))
    return done


def _document_fact_builds(build):
    """The document facts, each built by ``build(name)``, in files sorted by day for date-window reports."""
    return [(name, lambda name=name: build(name), None if name in ("affiliation_links", "drug_monthly") else ["day"])
            for name in DOCUMENT_FACTS]


def write_facts(store: TableStore, m: Mart, names: tuple[str, ...]) -> None:
    """Write the named facts and let the mart read them back, for jobs that use each of them several times."""
    _publish_tables(store, m, [(name, lambda name=name: m.table(name), None) for name in names])


def refresh_document_facts(store: TableStore, m: Mart, batch_size: int = BATCH_SIZE,
                           parallel: int = PARALLEL_JOBS) -> list[tuple[str, str]]:
    """Build and publish the ten document facts; additive ones from merged per-batch partials."""
    lo = m.src.document.agg(F.min("doc_id")).first()[0] or 0

    def build(name: str) -> DataFrame:
        if name not in ADDITIVE_KEYS:
            return m.table(name)
        partials = staged_partials(m.conformed(("channel", "app_version")), name, batch_size, lo)
        return merge_partials(partials, ADDITIVE_KEYS[name])

    return _publish_tables(store, m, _document_fact_builds(build), parallel)


def refresh_prescriber_facts(store: TableStore, m: Mart, parallel: int = PARALLEL_JOBS) -> list[tuple[str, str]]:
    """Build and publish the registration, sign-up, issuer and activity-span facts."""
    return _publish_tables(store, m, [(n, lambda n=n: m.table(n), None) for n in PRESCRIBER_FACTS], parallel)


def refresh_snapshots(store: TableStore, m: Mart, parallel: int = PARALLEL_JOBS) -> list[tuple[str, str]]:
    """Rebuild and publish the all-time snapshots (from the facts the mart currently holds)."""
    return _publish_tables(store, m, [(n, lambda n=n: m.table(n), None) for n in SNAPSHOT_TABLES], parallel)


def build_mart(spark: SparkSession, source_dir: str, store: TableStore | None = None,
               parallel: int = PARALLEL_JOBS) -> DataFrame:
    """Nightly job: check sources, build and publish every dimension, fact and snapshot.

    Steps run in dependency order: conformed documents, then dimensions and
    document facts, then issuance (contract-checked), the peak day and the
    facts that read the daily prescriber fact, then the snapshots from the published facts. Independent
    tables of a step are written concurrently. All tables belong to one release, which
    readers see only once the last table is written: the first failure stops the job
    and leaves the whole earlier mart in place. Running it twice publishes identical
    tables.
    """
    store = (store or store_for(spark)).for_release()
    readers.check_source_schemas(spark, source_dir)
    m = Mart(spark, source_dir, check=False)
    materialise_enriched(store, m)
    dimensions = [(n, lambda n=n: m.table(n), None) for n in DIMENSION_TABLES]
    first = [b for b in _document_fact_builds(m.table) if b[0] != "specialty_daily"]
    published = _publish_tables(store, m, dimensions + first, parallel)
    m.set("issuance", publish_issuance(store, m.issuance_by_id, clustered=True))
    published.append(("issuance", issuance_table(store).base))
    second = [("specialty_daily", lambda: m.specialty_daily, ["day"]), ("peak_day", lambda: m.peak_day, None)] + [(n, lambda n=n: m.table(n), None) for n in PRESCRIBER_FACTS]
    published += _publish_tables(store, m, second, parallel)
    published += refresh_snapshots(store, m, parallel)
    store.commit_release()
    return _summary(spark, published)


# generic sinks applied to mart tables -----------------------------------------------

def upsert_table(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into the latest version of ``name`` (empty when absent) and publish."""
    current = store.read_latest(name)
    merged = updates if current is None else upsert(current, updates, keys)
    return store.replace_table(name, merged)


def append_table(store: TableStore, name: str, rows: DataFrame, keys: list[str] | None,
                 order: list | None = None) -> DataFrame:
    """Append rows with new keys to the latest version of ``name`` and publish."""
    current = store.read_latest(name)
    if current is None:
        current = rows.limit(0)
    return store.replace_table(name, append_new(current, rows, keys, order))


def dimensions(m: Mart) -> dict[str, DataFrame]:
    return {name: m.table(name) for name in DIMENSION_TABLES}


# guarded refresh ----------------------------------------------------------------------

def lost_documents(published: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Documents per month in two versions of a daily fact, and how many the refreshed one has lost."""
    def monthly(fact: DataFrame, column: str) -> DataFrame:
        other = "refreshed_docs" if column == "published_docs" else "published_docs"
        return fact.groupBy(L.month_of("day").alias("month")).agg(F.sum("docs").alias(column)).withColumn(other, F.lit(0))

    both = monthly(published, "published_docs").unionByName(monthly(refreshed, "refreshed_docs"))
    months = both.groupBy("month").agg(F.sum("published_docs").alias("published_docs"), F.sum("refreshed_docs").alias("refreshed_docs"))
    return months.withColumn("lost", F.greatest(F.col("published_docs") - F.col("refreshed_docs"), F.lit(0))).withColumn("ok", F.col("lost") == 0)


def guard_refresh(store: TableStore, name: str, refreshed: DataFrame) -> DataFrame:
    """Replace a published daily fact only if no month loses documents; return the comparison by month.

    The refreshed fact is staged as a release that nobody sees, then compared with the published one. A refused
    release is never committed, so readers keep the published version throughout.
    """
    published = store.read_latest(name)
    staging = store.for_release()
    staged = store.spark.read.parquet(staging.publish(name, refreshed, sort_within=["day"]))
    months = lost_documents(staged.limit(0) if published is None else published, staged)
    if months.where(~F.col("ok")).isEmpty():
        staging.commit_release()
    return months


def quarantine_broken_references(store: TableStore, src) -> DataFrame:
    """Write the rows with broken references to one quarantine table per source; return how many rows miss each id.

    Sources and mart stay as they are.
    """
    counts = []
    for name in dict.fromkeys(table for table, _, _ in quality.REFERENCES):
        rows = src.table(name)
        broken = union_all([quality.rows_with_broken_reference(rows, column, src.table(target))
                            for table, column, target in quality.REFERENCES if table == name])
        kept = store.replace_table(f"quarantine_{name}", broken)
        counts.append(kept.groupBy(F.lit(name).alias("table_name"), "column_name", "missing_id").agg(
            F.count_distinct(rows.columns[0]).alias("referring_rows")))
    return union_all(counts)


# repairs ------------------------------------------------------------------------------

def issuance_differences(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Documents whose published issuance row is missing, outdated or deleted, with the columns that changed."""
    columns = sorted(set(fresh.columns) - {"doc_id"})
    old = published.select("doc_id", F.struct(*columns).alias("old"))
    new = fresh.select("doc_id", F.struct(*columns).alias("new"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    problem = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "deleted").otherwise("outdated")
    return (old.join(new, "doc_id", "full").select("doc_id", problem.alias("problem"), F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed"))
            .where((F.col("problem") != "outdated") | (F.size("changed") > 0)))


def repair_issuance(store: TableStore, fresh: DataFrame, clustered: bool = False) -> DataFrame:
    """Make the published issuance table equal ``fresh``, the issuance over the present sources; return what differed.

    Every document is compared, not only recent ones. ``fresh`` is computed and written once, then compared as
    written. One new manifest shows its id ranges with differences all at once; until then the old table stays
    readable, and all other ranges stay where they are. For ``clustered`` see :func:`publish_issuance`.
    """
    table = issuance_table(store)
    parts = table.manifest()
    published = table.read(schema=ISSUANCE_SCHEMA, entries=parts)
    run_dir, staged = stage_issuance(store, fresh, clustered)
    found = store.replace_table("issuance_repairs", issuance_differences(staged.limit(0) if published is None else published, staged))
    touched = {r[0] for r in with_id_bucket(found).select(ID_BUCKET).distinct().collect()}
    if touched:
        quality.assert_contract(quality.check_issuance_contract(staged), "issuance")
        table.commit(run_dir, keep=lambda part: part not in touched, previous=parts, only=touched)
    return found


DAILY_FACTS = tuple(name for name in DOCUMENT_FACTS if name.endswith("_daily"))


def refresh_changed_days(store: TableStore, m: Mart, since_id: int) -> DataFrame:
    """Bring the published daily facts up to date with the documents from ``since_id`` on, however late they are.

    Only the days on which such documents were issued are computed again, from all documents of these days; the
    published rows of other days are kept. All facts change in one release. Returned are rows and documents
    per fact and day, and whether the day was computed again.
    """
    materialise_enriched(store.for_release(), m)
    # One row per calendar day: sent to all tasks, so that neither documents nor facts are shuffled to find their days.
    days = F.broadcast(m.enriched.where(F.col("doc_id") >= since_id).select("day").distinct())
    touched = Mart(m.spark, m.src.source_dir, check=False)
    touched.set("enriched", m.enriched.join(days, "day", "left_semi"))
    release = store.for_release()

    def updated(name: str) -> DataFrame:
        published, fresh = store.read_latest(name), touched.table(name)
        return fresh if published is None else published.join(days, "day", "left_anti").unionByName(fresh)

    written = _publish_tables(release, m, [(name, lambda name=name: updated(name), ["day"]) for name in DAILY_FACTS])
    release.commit_release()
    marked = days.withColumn("touched", F.lit(True))
    counts = []
    for name, path in written:
        fact = store.spark.read.parquet(path)
        docs = F.sum("docs") if "docs" in fact.columns else F.lit(None).cast("bigint")
        counts.append(fact.groupBy(F.lit(name).alias("fact"), "day").agg(F.count(F.lit(1)).alias("rows"), docs.alias("docs")))
    return union_all(counts).join(marked, "day", "left").select(
        "fact", "day", "rows", "docs", F.coalesce("touched", F.lit(False)).alias("recomputed"))
