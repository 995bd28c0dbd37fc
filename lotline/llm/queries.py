"""Each operator applied to the whole ``documents`` table, with production parameters.

Every function takes (spark, tables_dir): a session and a folder of parquet
tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.contamination import contaminated_documents
from lotline.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from lotline.llm.language import held_out, predict_language, train_prototypes
from lotline.llm.credentials import scan_secrets
from lotline.llm.licenses import scan_licenses
from lotline.llm.near_duplicates import near_duplicates
from lotline.llm.negatives import hard_negatives
from lotline.llm.passages import remove_passages
from lotline.llm.pieces import encode_texts
from lotline.llm.repeats import remove_repeats
from lotline.llm.sharding import shard_documents
from lotline.llm.tables import benchmark, documents, embeddings, saved
from lotline.llm.vectors import is_whole, scaled
from lotline.llm.whitening import fit_whitening, identity_error

SHARDS = 40


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty training shards by document identifier."""
    return shard_documents(documents(spark, tables_dir), SHARDS)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    return find_exact_duplicates(documents(spark, tables_dir))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with how many words they cover."""
    return contaminated_documents(documents(spark, tables_dir), benchmark(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir).withColumn("held_out", held_out(F.col("doc_id")))
    prototypes = train_prototypes(docs.where(~F.col("held_out")))
    return predict_language(docs, prototypes).withColumn("held_out", held_out(F.col("doc_id")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and their parts in every document."""
    return scan_secrets(documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licenses(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates(documents(spark, tables_dir))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece encoding of every document, read back and compared."""
    return encode_texts(documents(spark, tables_dir), piece_model())


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    return remove_repeats(documents(spark, tables_dir))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of fifty words that earlier ones have."""
    found = remove_passages(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, against all others; a seventh of the labels is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = embeddings(spark, tables_dir).where(is_whole("embedding"))
    rows = rows.select("vec_id", moved.alias("label"), scaled("embedding", 256).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, "vec_id", "label", "vector")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading components of every embedding, uncorrelated and of unit variance.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of rows; null if it does not fit into 64 bits.
    """
    rows = embeddings(spark, tables_dir).where(is_whole("embedding")).select("vec_id", scaled("embedding", 1024, 100_000).alias("x"))
    fit = fit_whitening(rows, "x", 8)
    if not fit:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    count, sums = F.lit(fit.count), F.array(*[F.lit(s).cast("long") for s in fit.sums])
    difference = lambda x, s: F.try_subtract(F.try_multiply(count.cast("long"), F.coalesce(x, F.lit(0))), s)
    squares = F.transform(F.zip_with("x", sums, difference), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    whitened = saved(rows.select("vec_id", deviation.alias("deviation"), fit.apply("x").alias("components")), "whitened")
    error = identity_error(whitened, "components", len(fit.variances))
    explained = F.array(*map(F.lit, fit.explained))
    return whitened.select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), count.cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
