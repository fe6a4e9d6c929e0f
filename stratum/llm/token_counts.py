"""Token counts from a digest cache.

The cache is a Parquet folder with one count per text digest and tokenizer
version.  Texts are looked up by digest; only one copy of each missing text is
encoded, and its count is appended.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import stage_path

from .staging import staged
from .tokens import encode, tokenizer_folder, tokenizer_version

CACHE = "digest string, n_tokens long, tokenizer string"
LIMIT = 512


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Digest and count of all texts counted so far.  The first call for a folder makes an empty cache.

    Two jobs may have added the same text; it counts once.
    """
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, cache: str, folder: str) -> DataFrame:
    """doc_id, bytes (UTF-8) and tokens of every document, null texts counting as empty.

    The whole text is encoded, without added special tokens.  ``cache`` is the
    path of the cache and ``folder`` that of the tokenizer files, on every
    machine.  Other columns are ignored; repeated rows give repeated results.
    """
    spark, version = documents.sparkSession, tokenizer_version(folder)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    digests = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    # One document stands for all with the same text, so only its text moves.
    misses = (digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
              .join(cached_counts(spark, cache, version), "digest", "left_anti").withColumnRenamed("digest", "missing"))

    def encoded(batches):
        for batch in batches:
            counts = [len(encode(text.as_py(), folder)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    (texts.join(misses, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("missing")))
     .select("digest", "text").mapInArrow(encoded, "digest string, n_tokens long").dropDuplicates(["digest"])
     .withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache))
    # Stored counts let Spark split the join where one text has very many copies.
    return digests.join(staged(cached_counts(spark, cache, version), "counts"), "digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents of a folder of tables, starting from an empty cache."""
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), stage_path(spark, "token-cache"), tokenizer_folder())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
