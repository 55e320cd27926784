"""The text operators as jobs over a folder of tables: documents (doc_id,
text, lang, source), labels (doc_id, toxic), benchmark (item_id, text) and
embeddings (vec_id, embedding). Each reads every row and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.llm.alignment import align_tokenizers
from crowdsense.llm.decontamination import find_benchmark_passages
from crowdsense.llm.divergence import audit_sources
from crowdsense.llm.exact_dedup import deduplicate
from crowdsense.llm.language_id import identify_languages, learn_languages
from crowdsense.llm.license_scan import scan_licenses
from crowdsense.llm.mixing import mix_sources
from crowdsense.llm.packing import pack_documents
from crowdsense.llm.shared import table
from crowdsense.llm.shingle_join import link_similar_documents
from crowdsense.llm.substring_dedup import remove_repeated_passages
from crowdsense.llm.toxicity import Model as ToxicityModel
from crowdsense.llm.toxicity import learn_toxicity, score_toxicity
from crowdsense.llm.vector_search import search_nearest


def _fold(parts: int):
    """A document's part in a split by id, for holding labelled ones out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for every document, by exact text."""
    found = deduplicate(spark, f"{sf_dir.rstrip('/')}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def decontaminate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the place of each."""
    return find_benchmark_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def scan_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(table(spark, sf_dir, "documents"))


def document_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The toxicity network, learned without the documents of part 0 of 5."""
    labels = table(spark, sf_dir, "labels").where(_fold(5) != 0)
    return learn_toxicity(table(spark, sf_dir, "documents"), labels)


def score_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_toxicity(table(spark, sf_dir, "documents"), document_toxicity_model(spark, sf_dir))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    left = remove_repeated_passages(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_similar_documents(table(spark, sf_dir, "documents"))


def pack_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(table(spark, sf_dir, "documents"))


def identify_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned without part 1 of 3."""
    docs = table(spark, sf_dir, "documents")
    model = learn_languages(docs.select("doc_id", "text", "lang").where(_fold(3) != 1))
    return identify_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def align_document_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    aligned = align_tokenizers(table(spark, sf_dir, "documents"))
    digest = F.when(F.col("aligned") == "", "").otherwise(F.sha2(F.col("aligned").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("aligned")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search_nearest(table(spark, sf_dir, "embeddings"), "vec_id % 100 = 0")


def audit_document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How differently the sources of each language use its words."""
    return audit_sources(table(spark, sf_dir, "documents"))
