"""Corpus jobs over a folder of tables, each with its production settings.

Every function takes a session and the folder that holds ``documents.parquet``
and the other corpus tables, works on all rows of its table and returns the
result as a DataFrame.  The operators behind them return full texts and spans;
the jobs reduce those to digests that are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .copies import remove_copies
from .idfiles import read_ids, write_ids
from .languages import identify, learn
from .mixing import mix_sources
from .ngrams import score_texts
from .pieces import encode_pieces
from .quality import judge
from .repeats import remove_repeats
from .sketches import near_duplicates
from .urls import filter_urls
from .vectors import link_vectors
from .whitening import whiten


CRC32 = "crc32(ids)"  # unsigned, over little-endian 32-bit ids

# Host and path rules of the page filter; the longest that fits decides.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 35 or more words that stand elsewhere too are cut."""
    out = remove_repeats(table(spark, folder, "documents"), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    out = encode_pieces(table(spark, folder, "documents"))
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to coded files and describe each document as read back from them."""
    files = work_dir(spark, "token-ids")
    write_ids(table(spark, folder, "documents"), files)
    return read_ids(spark, files).select("doc_id", "start", "n_tokens", F.expr(CRC32).alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 0.85 similar."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether its language's and source's limits let it pass."""
    return judge(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to use, judged by their URLs."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model of the documents that aren't held out."""
    return score_texts(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read documents so that small sources count more, none being read more than twice."""
    return mix_sources(table(spark, folder, "documents"), max_repeats=2.0)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document once strings of 100 bytes that start earlier in the corpus are cut."""
    out = remove_copies(table(spark, folder, "documents"), window=100)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and the groups they form."""
    return link_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding along the four strongest components, of unit variance.

    ``deviation`` is null where it exceeds a long, which takes some ten million distinct vectors.
    """
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = identify(docs, learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
