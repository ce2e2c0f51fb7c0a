"""Helpers for reading corpus tables, resolving labels and assigning documents to folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.frames import broadcast_if_small
from touchline.workspace import materialize_with_metrics

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `folds`, is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, dropping nulls and ids with conflicting labels."""
    valid_df = labels.select("doc_id", (F.col(column) == 1).alias("label")).dropna()
    agg_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("any")
    )
    return agg_df.filter(F.col("label") == F.col("any")).drop("any")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose `quality` label is 1."""
    trusted_ids = (
        get_consistent_labels(labels, "quality").filter("label").select("doc_id")
    )
    ids_df, metrics = materialize_with_metrics(trusted_ids, count=F.count("*"))
    return docs.join(broadcast_if_small(ids_df, metrics["count"]), "doc_id", "semi")
