"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps. ``run`` writes
every stage's result to the shared work folder and reads it again for the next one, so a
lost executor costs at most the current stage. Stages keep extra columns of the documents,
whatever their names, and return an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import jobs, languages, near_duplicates, personal_data, pieces
from marketlake.llm.benchmark_search import benchmark_passages
from marketlake.session import new_work_dir


def packed(docs: DataFrame) -> DataFrame:
    """The rows as one struct column ``doc``: columns added beside it can't clash with theirs."""
    return docs.select(F.struct("*").alias("doc"))


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets ``lang`` to the predicted language and drops documents without any letters.
    Where no document has a language to learn from, it is ``und`` for all that are kept."""
    model = languages.fit(docs)
    found = packed(docs).select("doc", languages.predicted_language(model, docs, F.col("doc.text")).alias("found"))
    return (found.where("found.letters")
            .select(F.col("doc").withField("lang", F.col("found.lang")).alias("doc")).select("doc.*"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id."""
    work = new_work_dir(spark, "without-near-duplicates")
    (packed(docs).select("doc", F.monotonically_increasing_id().alias("row"), near_duplicates.fingerprints(F.col("doc.text")).alias("fingerprint"))
     .write.parquet(f"{work}/documents"))
    table = spark.read.parquet(f"{work}/documents")
    grouped = near_duplicates.duplicate_groups(table.select("row", "fingerprint", F.col("doc.doc_id").alias("doc_id")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = grouped.groupBy("group").agg(F.min(order)["row"].alias("row"))
    grouped.join(kept, "row", "left_anti").select("row").write.parquet(f"{work}/dropped")
    return table.join(spark.read.parquet(f"{work}/dropped"), "row", "left_anti").select("doc.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = benchmark_passages(packed(docs).withColumn("text", F.col("doc.text")), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("passages.n_hit = 0").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data in the texts and updates ``n_chars`` where that changes them."""
    found = packed(docs).select("doc", personal_data.personal_spans(F.col("doc.text")).alias("spans"))
    text = personal_data.masked(F.col("doc.text"), F.col("spans"))
    changed = found.select(F.when(F.size("spans") > 0, F.col("doc").withField("text", text)).otherwise(F.col("doc")).alias("doc"), "spans")
    n_chars = F.when(F.size("spans") > 0, F.length("doc.text").cast("long")).otherwise(F.col("doc.n_chars"))
    return changed.select(F.col("doc").withField("n_chars", n_chars).alias("doc")).select("doc.*")


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document: doc_id, source, lang, n_ids, ids and
    ``round_trip``, whether decoding the ids gives the text again."""
    encoded = pieces.encoded_pieces(spark, F.col("text"), jobs.vocabulary(jobs.PIECE_MODEL, None))
    return (docs.select("doc_id", "source", "lang", encoded.alias("pieces"))
            .select("doc_id", "source", "lang", F.size("pieces.ids").cast("long").alias("n_ids"), "pieces.ids", F.col("pieces.exact").alias("round_trip")))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = jobs.documents(spark, sf_dir)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
