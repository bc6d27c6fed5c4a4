"""Preparing a corpus for training: five stages, each written as a table and read by the next.

Toxic documents go, one document of each near-duplicate group stays, documents that hold
benchmark items go, personal data is masked, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import find_contamination
from pricelens.llm.encoding import vocabulary_path
from pricelens.llm.jobs import END_ID, SEQUENCE_LENGTH, fold
from pricelens.llm.packing import pack_documents
from pricelens.llm.personal_data import find_personal_data, learn_personal_data, masked
from pricelens.llm.simhash import near_duplicate_groups
from pricelens.llm.tables import stored
from pricelens.llm.texts import free_name
from pricelens.llm.toxicity import learn_toxicity, score_toxicity
from pricelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = learn_toxicity(docs, read_table(spark, tables, "labels").where(fold() != 0))
    into = free_name(docs, "toxicity")
    return score_toxicity(docs, model, into=into).where(F.col(into)["score"] < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id stay."""
    groups = near_duplicate_groups(docs, shingle=3, max_distance=2)
    copies = groups.where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark items."""
    found = find_contamination(docs, read_table(spark, tables, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with their personal data replaced by its kind; ``n_chars`` follows the new text."""
    into = free_name(docs, "personal")
    found = find_personal_data(docs, learn_personal_data(docs), into=into)
    found = found.withColumn("text", masked(F.col("text"), F.col(into)["spans"]))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size(F.col(into)["spans"]) > 0, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences, as pieces of documents in their places."""
    pieces = pack_documents(docs, vocabulary_path(None, "word_bpe_49k.json"), END_ID, SEQUENCE_LENGTH)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored, so a lost executor costs one stage at most."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
