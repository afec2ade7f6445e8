"""rxmart: a prescription-data mart and its reports, built on Spark DataFrames.

The library turns the operational extracts of an electronic-prescription service
(documents, visits, prescribers, facilities, prescribed items and a serial-number
pool) into a star-schema mart of dimensions, daily and monthly facts and all-time
snapshots, and answers the dashboard and audit questions over it as DataFrames.

Layout:
    sources/    declared source schemas, readers, registry CSV and lookup ingest
    functions/  column expressions shared by every job (labels, slices, rounding)
    operators/  conformance, dimensions, facts, snapshots, measures, quality checks
                and the table sinks (versioned publish, upsert, partial merge)
    plans/      the mart object, reports, the nightly and incremental jobs
    streaming/  Structured Streaming variants of the document facts
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
