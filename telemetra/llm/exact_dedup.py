"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per digest, anti-joined with the index by sort-merge, and what is left
is appended, so each digest has one row that names the document that stays.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources import fs

#: An empty file beside the data, which Spark doesn't read, tells the number of buckets.
_BUCKETS_FILE = "_buckets_"
_COLUMNS = "digest string, batch string, keep_id long, group_size long"


def text_digest(text: str) -> Column:
    """SHA-256 of the text in UTF-8, lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


class DigestIndex:
    """The digests of all texts seen so far, kept under ``location``.

    Open the same location again to go on with the index in another session.
    ``buckets`` is fixed when the index is first made; another number is an
    error later on, since its rows would no longer meet those of the same text.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int):
        self.spark, self.location, self.buckets = spark, location, buckets
        made = [int(name[len(_BUCKETS_FILE):]) for name in fs.list_names(spark, location) if name.startswith(_BUCKETS_FILE)]
        if made and made != [buckets]:
            raise ValueError(f"the index at {location} has {made[0]} buckets, not {buckets}")
        self.table = f"text_digests_{hashlib.md5(location.encode()).hexdigest()}"
        fs.mkdirs(spark, location)
        fs.touch(spark, f"{location}/{_BUCKETS_FILE}{buckets}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def add(self, docs: DataFrame, batch: str, text: str = "text", doc_id: str = "doc_id") -> None:
        """Append the digests of a batch that the index lacks.

        Of equal texts the largest ``doc_id`` is recorded as the one that
        stays, null only where all ids are null. A batch that was added before
        adds nothing.
        """
        groups = (docs.select(text_digest(text).alias("digest"), F.col(doc_id).cast("long").alias("id"))
                  .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
        new = self._unknown(groups, self.spark.table(self.table), F.col("group_size") > 0)
        (new.select("digest", F.lit(batch).alias("batch"), "keep_id", "group_size")
         .repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.location).saveAsTable(self.table))

    def copies(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """Each document of an added batch with the document that stands for its text.

        Returns doc_id, keep_id, group_size (in the batch that brought the
        text), kept and text_sha256. Rows that repeat the id and text of the
        kept row are the same document and are kept with it.
        """
        # Read as plain files, not as buckets: both sides are then shuffled, and a text with very many copies is split.
        known = self.spark.read.schema(_COLUMNS).parquet(self.location).select("digest", "keep_id", "group_size")
        rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"))
        return rows.join(known, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"))

    def first_seen(self, docs: DataFrame, batch: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """The documents of an added batch whose text no earlier batch had, one for each text, all columns as they were.

        Copies are combined before the shuffle, so a text with very many of
        them costs no more than another.
        """
        earlier = self.spark.table(self.table).where(F.col("batch") != batch)
        rows = docs.select(text_digest(text).alias("digest"), F.struct(F.col(doc_id)).alias("rank"), F.struct("*").alias("row"))
        unique = rows.groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
        return self._unknown(unique, earlier, F.col("row").isNotNull()).select("row.*")

    @staticmethod
    def _unknown(groups: DataFrame, known: DataFrame, summed: Column) -> DataFrame:
        """The groups whose digest isn't known.

        ``summed`` is always true. As it needs a summed column, it keeps the
        join above the sums, which would otherwise be made only after every
        copy has been shuffled.
        """
        known = known.select(F.col("digest").alias("known")).hint("merge")
        return groups.join(known, (F.col("digest") == F.col("known")) & summed, "left_anti")
