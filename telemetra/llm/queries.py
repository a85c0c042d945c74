"""The text operators applied to a folder of tables, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.common import WORD, stored
from telemetra.llm.conversation_trie import end_list_digests, end_lists, trie_nodes, whole_sequences
from telemetra.llm.exact_dedup import DigestIndex
from telemetra.llm.html_text import example_pages, extract_main_text, fit_page_model
from telemetra.llm.language_id import detect_language, fit_language_model
from telemetra.llm.mixing import plan_mix, share_out
from telemetra.llm.packing import pack_documents
from telemetra.llm.periodic_runs import collapse_runs
from telemetra.llm.pii import PATTERN_KINDS, find_personal_data, fit_personal_data, labelled_sentences
from telemetra.llm.quality import breaks_rules, flag_outliers, statistic_vector, text_statistics
from telemetra.llm.repeats import remove_repeats
from telemetra.llm.simhash import near_duplicates
from telemetra.llm.token_blocks import read_tokens, write_tokens
from telemetra.session import new_work_dir

MIX_SHARE = 1.5
MIX_WEIGHTS = (3, 1, 2)
SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
#: The usual cut-off for Mahalanobis distances: of normal texts, one in a thousand is lost.
OUTLIER_CHANCE = 1e-3


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def source_targets(docs: DataFrame) -> dict:
    """Size and target of each source, for half as many words again as there are.

    ``docs`` has source and size (words). Sources weigh 3, 1, 2 in turn by name,
    null last, and none is repeated more than twice.
    """
    found = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    weights = {s: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, s in enumerate(names)}
    sizes = {s: found[s] or 0 for s in names}
    target = share_out(sizes, weights, MIX_SHARE * sum(sizes.values()))
    return {s: (sizes[s], target[s]) for s in names}


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = stored(_documents(spark, tables_dir).select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(docs)
    docs = docs.withColumn("sources", F.array("source"))
    passes = plan_mix(docs, {s: target for s, (_, target) in targets.items()})
    sources = spark.createDataFrame([(s, *t) for s, t in targets.items()], "name string, source_size long, target double")
    return (docs.withColumn("taken", passes * F.col("size"))
            .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw a quarter of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return detect_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays of its exact copies."""
    docs = _documents(spark, tables_dir)
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.add(docs, "documents")
    return index.copies(docs)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its SimHash and the group of near copies that it belongs to."""
    found = near_duplicates(_documents(spark, tables_dir), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, tables_dir), tokenizer_path(), SEQUENCE_LENGTH)


def compressed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the compressed token table of the corpus, with a checksum of what is read back."""
    folder = new_work_dir(spark, "tokens")
    write_tokens(_documents(spark, tables_dir), folder, tokenizer_path())
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one has."""
    found = remove_repeats(_documents(spark, tables_dir).select("doc_id", "text"), min_words=13)
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by pattern, and the places of all finds."""
    model = fit_personal_data(labelled_sentences(spark))
    found = find_personal_data(_documents(spark, tables_dir).select("doc_id", "text"), model)
    by_pattern = F.filter("personal_data", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page without what surrounds it."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_page_model(example_pages(spark)))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality statistics of each document and whether it is kept."""
    counted = _documents(spark, tables_dir).select("doc_id", "lang", "source", text_statistics("text").alias("counts"))
    rows = stored(counted.select("doc_id", "lang", "source", "counts.*").withColumn("base_failed", breaks_rules()), "statistics")
    judged = flag_outliers(rows, statistic_vector(), ["lang", "source"], ~F.col("base_failed"), OUTLIER_CHANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.col("outlier")).alias("kept"), "lang", "source")


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """The runs of each text: how many, the one with the most periods, and digests of all runs and of the text without repeats.

    Takes doc_id and text. Of runs with equally many periods the first counts, and there the one with the smaller period.
    """
    runs = F.col("periodic.runs")
    most = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumns({"most": most, "lines": F.array_join(lines, "")})
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
                        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each common beginning of conversations with what storing it once saves, and a digest of those that end there."""
    whole = whole_sequences(turns, conversations)
    nodes = trie_nodes(whole).join(end_list_digests(end_lists(whole)), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
