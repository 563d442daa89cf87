"""From raw documents to token ids: the stages of corpus preparation in order.

Each stage takes a session, the documents its predecessor kept and the folder of tables, and
returns a DataFrame.  All but the last return the columns of ``documents``.  The first adds
``row``, a number of its own for every row, by which later stages find rows again: ids can be null
or repeated.  Its result must be written before it is used, so that the numbers stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm.mixing import mix_sources
from storeloom.llm.pieces import encode_pieces
from storeloom.llm.quality import judge
from storeloom.llm.repeats import remove_repeats
from storeloom.llm.sketches import near_duplicates
from storeloom.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, numbered in the order of their ids."""
    alike = docs.withColumn("alike", F.struct("doc_id", "lang", "source", F.xxhash64("text").alias("text")))  # judged alike
    kept = judge(alike, "alike").filter("kept").select(F.col("doc_id").alias("alike"))
    return alike.join(kept, "alike", "left_semi").select(docs.columns).orderBy(
        "doc_id", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(docs, shingle=5, percent=80, id_col="row").filter("kept").select(F.col("doc_id").alias("row"))
    return docs.join(kept, "row", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that others hold too; those without such passages stay as they are."""
    cut = remove_repeats(docs, "row").filter("n_removed > 0").select(F.col("doc_id").alias("cut_row"), F.col("text").alias("rest"))
    changed = {"text": F.coalesce(cut["rest"], docs["text"]), "n_chars": F.when(
        cut["rest"].isNull(), docs["n_chars"]).otherwise(F.char_length(cut["rest"]).cast("long"))}
    return docs.join(cut, docs["row"] == cut["cut_row"], "left").select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources asks for: each at least once, small sources up to twice.

    Every file of the result is a sample of the whole mixture in its order, so copies of a document stand far apart.
    """
    reads = mix_sources(docs, max_repeats=2.0, id_col="row").select(F.col("doc_id").alias("read_row"), "position")
    return docs.join(reads, docs["row"] == reads["read_row"]).sortWithinPartitions(reads["position"]).select(
        *[docs[c] for c in docs.columns])


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, little-endian 32-bit integers."""
    return encode_pieces(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mixture", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
