"""The corpus operators applied to whole tables: each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm import byte_pairs, embedding_links, main_text, mixing, personal_data, repeated_spans, secrets, sharding, shingle_join, sketches, spans, toxicity
from rxmart.llm.frames import read_table


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    digest = byte_pairs.round_trip(F.col("text"), byte_pairs.vocabulary_path())
    return read_table(spark, data_dir, "documents").select("doc_id", digest.alias("digest")).select("doc_id", "digest.*")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of the fixed shapes, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    model = personal_data.fit(documents)
    found = documents.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("found"))
    return _span_report(found, personal_data.KINDS)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the fixed shapes, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    return _span_report(found, secrets.KINDS[:3])


def _span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    counts = [spans.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in base]
    digest = F.sha2(spans.listed(F.col("found"), base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans.listed(F.col("found")).alias("spans"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids.

    The quarter whose hashed id leaves the remainder 2 is held out to measure accuracy.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with repeating source weights 1, 2, 3 takes."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates of every vector and the group it belongs to, at cosine 0.95."""
    return embedding_links.near_duplicates(read_table(spark, data_dir, "embeddings"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are.

    The edited copy ends with the start of the next document instead of its own second half.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = sketches.with_next(texts.withColumn("print", sketches.sketch(F.col("text"))), ["text", "print"])
    edited = pairs.withColumn("edited", sketches.replace_second_half(F.col("text"), F.col("next_text")))
    both = edited.withColumn("edited_print", sketches.sketch(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text(F.col("print")).alias("fingerprint"), sketches.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        sketches.resemblance(F.col("print"), F.col("next_print")).alias("near_next"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to at least 75 percent."""
    return shingle_join.similar_groups(read_table(spark, data_dir, "documents"))


def remove_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeated_spans.without_repeats(read_table(spark, data_dir, "documents"), with_bytes=False).drop("kept")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; no shard has two rows more than another."""
    places = sharding.document_places(read_table(spark, data_dir, "documents"))
    return places.select(
        "doc_id", (F.col("n_bytes") + sharding.ROW_BYTES).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
