"""Corpus jobs over a folder of tables. Each takes the session and the folder, and
returns one row per document with the figures that its operator's docstring defines."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import languages, licences, line_frequency, near_duplicates, personal_data, pieces, shards, token_edits, token_records
from marketlake.llm.benchmark_search import benchmark_passages
from marketlake.llm.lexical_search import best_documents
from marketlake.llm.periodic_runs import periodic_runs
from marketlake.session import new_work_dir

SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
HELD_OUT_FOLDS = 5


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    """Path of a vocabulary file; its folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether enough of it is left without its host's boilerplate lines."""
    return line_frequency.line_quality(documents(spark, folder)).drop("clean_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, as hexadecimal text, and the smallest id among its near duplicates."""
    docs = documents(spark, folder).select("doc_id", near_duplicates.fingerprints(F.col("text")).alias("fingerprint"))
    grouped = near_duplicates.duplicate_groups(docs)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of those items' ids."""
    found = benchmark_passages(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", F.col("passages.n_words").cast("long").alias("n_words"), F.col("passages.n_hit").cast("long").alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"), F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A fifth of them, by a hash of the id, is
    held out from the fit, so that the labels of these measure the accuracy."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % HELD_OUT_FOLDS == 0
    model = languages.fit(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), languages.predicted_language(model, docs, F.col("text")).alias("predicted"))
    return predicted.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, all spans as kind:start:end, and a digest of the basic kinds."""
    found = documents(spark, folder).select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("found", lambda s: s["kind"].isin(*personal_data.ALWAYS_KEPT))
    return found.select("doc_id", *[count(kind) for kind in personal_data.ALWAYS_KEPT],
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def masked_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document before and after its personal data is masked. Masking is
    applied as edits to the documents' token trees, so only the text around them is encoded twice."""
    ranks = vocabulary(BYTE_RANKS, tokenizers)
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select("doc_id", text.alias("text"), personal_data.merged(personal_data.personal_spans(text)).alias("spans"))
    edits = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("text")))
    tree = token_edits.token_tree(spark, F.col("text"), ranks)
    edited = docs.select("doc_id", F.size("spans").cast("long").alias("n_edits"), F.length("text").cast("long").alias("n_chars"),
                         token_edits.edited_text(spark, F.col("text"), tree, edits, ranks).alias("edited"))
    return edited.select("doc_id", "n_chars", F.col("edited.n_tokens_before").alias("n_tokens"), "n_edits",
                         F.col("edited.n_tokens").alias("n_tokens_masked"), F.col("edited.chars_encoded").alias("n_chars_encoded_again"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a position in it for every document; the shards have near-equal sizes in bytes."""
    placed = shards.balanced_shards(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text again."""
    model = vocabulary(PIECE_MODEL, tokenizers)
    encoded = documents(spark, folder).select("doc_id", pieces.encoded_pieces(spark, F.col("text"), model).alias("pieces"))
    return encoded.select("doc_id", F.size("pieces.ids").cast("long").alias("n_ids"), F.col("pieces.exact").alias("round_trip"), "pieces.ids")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, by SPDX identifier, and the score of the best match."""
    found = documents(spark, folder).select("doc_id", licences.licence_statements(F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found").cast("long").alias("n_licences"),
                        F.array_join(F.transform("found", lambda x: x["licence"]), ",").alias("licences"),
                        F.array_max(F.transform("found", lambda x: x["score"])).alias("best_score"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with the most repeats (of
    equal ones the first), and digests of all runs and of the text without the repeats."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    # Runs come by start, then period, so only a run with more repeats takes the place of one before it.
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
                    lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    digests = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(listed, 256).alias("runs_sha256"),
                           F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return digests.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                          F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_record_index(spark: SparkSession, folder: str, output: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to record files and read them back: the place of each
    document's ids among all ids, their number, and a checksum of them."""
    with open(vocabulary(BYTE_TOKENIZER, tokenizers), encoding="utf-8") as file:
        definition = file.read()
    index = token_records.write_token_records(documents(spark, folder), output or new_work_dir(spark, "token-records"), definition, END_ID)
    read = token_records.read_token_records(index, lambda ids: (len(ids), zlib.crc32(ids.astype("<u4"))), "n_tokens long, ids_crc32 long")
    return token_records.with_global_start(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
