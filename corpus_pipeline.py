"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``docs``, whatever further ones it has; only names that begin with two
underscores are reserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import stored
from telemetra.llm.exact_dedup import DigestIndex, text_digest
from telemetra.llm.language_id import UNDETERMINED, detect_language, fit_language_model
from telemetra.llm.mixing import plan_mix
from telemetra.llm.packing import pack_documents
from telemetra.llm.queries import SEQUENCE_LENGTH, source_targets, tokenizer_path, word_count
from telemetra.llm.simhash import near_duplicates
from telemetra.session import new_work_dir

#: The workers also hold what the stages before have loaded, so few words are kept.
KEPT_WORDS = 100_000


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of documents that lack it, and drop those that have none: without text or letters.

    Where no document names its language there is nothing to learn from, and
    ``lang`` stays null.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_language_model(written)
    if not model.languages:
        return written
    # No condition on the prediction: Spark would make it once for the condition and once for the column.
    found = detect_language(written, model, prediction="__lang", score="__certainty")
    return found.withColumn("lang", F.coalesce("lang", F.nullif("__lang", F.lit(UNDETERMINED)))).select(*docs.columns)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.add(docs, "documents")
    return index.first_seen(docs, "documents")


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = docs.withColumn("__near_key", F.struct("doc_id", text_digest("text").alias("digest")))
    groups = near_duplicates(keyed, doc_id="__near_key", shingle=3, max_bits=2)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__near_key"))
    return keyed.join(others, "__near_key", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents are left out, kept or repeated."""
    sized = docs.withColumns({"__size": word_count("text"), "__sources": F.array("source")})
    sizes = stored(sized.select("doc_id", "source", F.col("__size").alias("size"), "__size", "__sources"), "sizes")
    targets = {s: target for s, (_, target) in source_targets(sizes).items()}
    passes = plan_mix(sizes, targets, sources="__sources", size="__size")
    return sized.withColumn("__pass", F.explode(F.array_repeat(F.lit(1), passes))).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and lay it out in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path(), SEQUENCE_LENGTH, kept_words=KEPT_WORDS)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", exact_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
