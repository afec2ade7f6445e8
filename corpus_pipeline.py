"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the same
columns; the last one returns token ids. ``run`` applies them to the ``documents`` table and
keeps every stage's result as Parquet in the cluster's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.config import checkpoint_dir
from rxmart.llm import byte_pairs, mixing, personal_data, shingle_join, spans, toxicity
from rxmart.llm.frames import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to at least 75 percent."""
    return shingle_join.one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each piece of personal data replaced by its kind."""
    found = personal_data.personal_spans(F.col("text"), personal_data.fit(docs))
    return _with_text(docs, spans.redacted(F.col("text"), found))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What a mix of the sources by their weights takes of each document, once per pass over its source."""
    mix = mixing.mixed(docs)
    return _with_text(mix, F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it."""
    tokens = byte_pairs.encoded(F.col("text"), byte_pairs.vocabulary_path())
    return (docs.select("doc_id", "lang", "source", tokens.alias("tokens"))
            .select("doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.intact"))


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and its length where they state one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
