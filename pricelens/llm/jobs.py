"""The text jobs: each applies one operator to a whole table and returns one row per finding.

``spark`` is the session and ``tables`` the folder that holds ``documents.parquet`` and the
others. Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.collocations import mine_collocations
from pricelens.llm.decontamination import find_contamination
from pricelens.llm.encoding import vocabulary_path
from pricelens.llm.language_model import score_texts
from pricelens.llm.neighbours import nearest_neighbours
from pricelens.llm.packing import pack_documents
from pricelens.llm.personal_data import KINDS as PERSONAL_KINDS
from pricelens.llm.personal_data import find_personal_data, learn_personal_data
from pricelens.llm.secret_scan import KINDS as SECRET_KINDS
from pricelens.llm.secret_scan import learn_secrets, scan_secrets
from pricelens.llm.simhash import near_duplicate_groups
from pricelens.llm.source_mixing import mix_sources
from pricelens.llm.token_counts import count_prefix_tokens, longest_prefix
from pricelens.llm.token_files import new_token_folder, token_file_index, write_token_files
from pricelens.llm.toxicity import learn_toxicity, score_toxicity
from pricelens.sources.tables import read_table

TOKEN_LIMIT = 1024
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SEQUENCE_LENGTH = 4096
END_ID = 2


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4: the fifth of the documents that an id falls into."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text")


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the 1,024 tokens of a context."""
    docs = documents(spark, tables).withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    counted = count_prefix_tokens(docs, vocabulary_path(None, "byte_bpe_50k.json"), keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "tokens.n_tokens",
                          (F.col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def pack_token_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: one row for each piece of a document."""
    pieces = pack_documents(documents(spark, tables), vocabulary_path(None, "word_bpe_49k.json"), END_ID, SEQUENCE_LENGTH)
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def export_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to seekable compressed files, read them back and index them."""
    path = new_token_folder(spark)
    write_token_files(documents(spark, tables), path, vocabulary_path(None, "byte_bpe_50k.json"), END_ID)
    return token_file_index(spark, path).withColumnRenamed("id", "doc_id")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, tables), shingle=3, max_distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def score_document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs, labels = documents(spark, tables), read_table(spark, tables, "labels")
    model = learn_toxicity(docs, labels.where(fold() != 0))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units: one row per pair."""
    return find_contamination(documents(spark, tables), read_table(spark, tables, "benchmark"))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_digest(column: str, kinds: tuple[str, ...]) -> list[Column]:
    """Counts and a hash of the spans that the written patterns found, and a list of all spans as text."""
    written = F.filter(column, lambda s: ~s["learned"])
    counts = [F.size(_of_kind(written, k)).cast("long").alias(f"n_{k}") for k in kinds]
    return [*counts, F.sha2(_span_list(written), 256).alias("base_sha256"), _span_list(F.col(column)).alias("spans")]


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans, the learned formats' ones included."""
    docs = documents(spark, tables)
    found = scan_secrets(docs, learn_secrets(docs), keep=["doc_id"])
    return found.select("doc_id", *_span_digest("secrets.spans", SECRET_KINDS))


def find_personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by pattern, and all spans, the tagger's own included."""
    docs = documents(spark, tables)
    found = find_personal_data(docs, learn_personal_data(docs), keep=["doc_id"])
    return found.select("doc_id", *_span_digest("personal.spans", PERSONAL_KINDS))


def find_similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    table = read_table(spark, tables, "embeddings")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def score_document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is, by an attention model and by word frequencies from four fifths of the ids."""
    vocabulary = vocabulary_path(None, "word_bpe_49k.json")
    scored = score_texts(documents(spark, tables), fold() != 1, vocabulary, end_id=49407)
    return scored.select(F.col("id").alias("doc_id"), (fold("id") == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def mix_document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How often a training mix takes every document, if sources weigh 5, 2 and 1 in turn and repeat at most 3 times."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(SOURCE_WEIGHTS)
    weights = docs.select("source").distinct().withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn))
    mixed = mix_sources(docs, weights, most=3.0)
    return mixed.select("doc_id", F.col("mix.words").alias("size"), F.col("mix.source_words").alias("source_size"), "mix.target",
                        (F.col("mix.words") * F.col("mix.copies")).alias("taken"))


def find_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance, of those that occur 100 times."""
    return mine_collocations(read_table(spark, tables, "documents"), least=100, top=2000)
