"""From raw documents to packed training rows.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept, and returns a DataFrame, which is written as Parquet and read
again for the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdsense.config import run_dir
from crowdsense.llm.decontamination import find_benchmark_passages
from crowdsense.llm.jobs import document_toxicity_model
from crowdsense.llm.mixing import mix_sources
from crowdsense.llm.packing import pack_documents
from crowdsense.llm.shared import table
from crowdsense.llm.shingle_join import link_similar_documents
from crowdsense.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject."""
    scored = score_toxicity(docs, document_toxicity_model(spark, sf_dir))
    return _without(docs, scored.where("score >= 0.5"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies. Of rows that repeat
    an id and its text one stays; other texts under the same id stay too."""
    first = _without(docs, link_similar_documents(docs).where("component_id <> doc_id"))
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return first.withColumn("_nth", F.row_number().over(same)).where("_nth = 1 or doc_id is null").drop("_nth")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return _without(docs, find_benchmark_passages(docs, table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    taken = mix_sources(docs, carry=F.struct(*docs.columns)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("carried.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    return pack_documents(docs)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept in shared storage."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
