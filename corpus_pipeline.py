"""From raw documents to clean, encoded training text, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns their encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.contamination import contaminated_documents
from lotline.llm.exact_duplicates import exact_duplicates
from lotline.llm.language import UNKNOWN, held_out, predict_language, train_prototypes
from lotline.llm.near_duplicates import near_duplicates
from lotline.llm.pieces import encode_texts
from lotline.llm.queries import piece_model
from lotline.llm.tables import benchmark, documents, saved


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document with its text and a key: its identifier, which may repeat, and a hash of the whole row."""
    key = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64(*docs.columns).alias("hash"))
    return docs.select(F.struct("*").alias("doc"), key.alias("key"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language: null, empty or without a letter. A missing label is replaced by the prediction.

    If no text is labelled, none can be predicted, and only those without a letter are dropped.
    """
    prototypes = train_prototypes(docs.where(~held_out(F.col("doc_id"))))
    judged = predict_language(docs.select(F.struct("*").alias("doc"), "text"), prototypes, "doc")
    label = F.coalesce("doc.lang", "lang_pred")
    known = F.col("lang_pred") != UNKNOWN if prototypes else F.col("doc.text").rlike(r"\p{L}")
    return judged.where(known).select(
        *[label.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest identifier. A null text equals an empty one."""
    rows = _keyed(docs)
    kept = exact_duplicates(rows, "key").where("kept").select("key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near duplicates; those without words all stay."""
    rows = _keyed(docs)
    kept = near_duplicates(rows, "key").where("key = component_id").select("key")
    return rows.join(kept, "key", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. A null text holds none."""
    rows = _keyed(docs)
    clean = contaminated_documents(rows, benchmark(spark, tables_dir), "key").where("not contaminated").select("key")
    return rows.join(clean, "key", "left_semi").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of each document that is left; a null or empty text has none."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
