"""Text statistics, and the rejection of texts made of lines that their host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_work_dir

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def repeated_words(word_keys: Column, width: int = REPEAT_WINDOW) -> Column:
    """Number of words inside ``width``-word windows that occur twice or more.

    ``word_keys`` is an array column with one hash per word. The windows' hashes are
    sorted together with their positions, so repeated ones stand side by side.
    """
    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            return F.sort_array(F.transform(
                F.filter(pairs, lambda p, k: (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"])),
                lambda p: p["i"]))

        def covered(starts: Column) -> Column:
            return F.aggregate(
                F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width)))),
                F.lit(0).cast("long"), lambda total, n: total + n)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            bind(bind(ordered, repeated), covered))

    starts = F.sequence(F.lit(0), F.size(word_keys) - width)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(word_keys, i + k) for k in range(width)]))
    return F.when(F.size(word_keys) < width, F.lit(0).cast("long")).otherwise(bind(windows, count))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def normalised_line(line: Column) -> Column:
    """Lower case, white space runs as one space, digits as zero: counters and dates don't tell lines apart."""
    return F.regexp_replace(F.lower(F.trim(F.regexp_replace(line, SPACE, " "))), "[0-9]", "0")


def line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, normalised_line(line))


def line_quality(docs: DataFrame, max_documents: int = 3, max_share: float = 0.05, min_left: float = 0.3,
                 min_words: int = 20, max_repeated_percent: int = 30, id_col: str = "doc_id", text_col: str = "text",
                 host_col: str = "source") -> DataFrame:
    """Every text without its host's boilerplate lines, its statistics and whether to keep it.

    Lines are normalised and hashed with their host. A line found in more than
    ``max_share`` of the different texts of one host, and in more than ``max_documents`` of
    them, is boilerplate there. The share makes the verdict the same however much of a host
    is given; the count keeps a host of few texts from losing lines that two of them share by
    chance. Copies of one text count once, so a copied text doesn't turn its own lines into
    boilerplate.
    Boilerplate lines are removed, and a document is rejected when they leave less
    than ``min_left`` of its characters. So is one that fails the base rules: fewer than
    ``min_words`` words, or over ``max_repeated_percent`` of them in repeated windows.

    Returns one row per input row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``boilerplate_chars``, ``line_chars``,
    ``base_failed``, ``kept`` and ``clean_text``, the text without its boilerplate lines; the
    statistics are those of the whole text. A null text counts as empty and fails; a null host is a
    host of its own. Other columns are ignored.

    The texts are read once. What follows works on a table of texts and line hashes in the
    shared work folder, of which the texts are read only if ``clean_text`` is used; the boilerplate lines are written there too, so that Spark knows their
    size before it chooses between a broadcast and a shuffled join.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"),
        F.array_remove(F.split(text, SPACE, -1), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    host = F.col("host")
    measured = parts.select(
        "row", "id", "host", "text", F.xxhash64("text").alias("text_key"), F.xxhash64(host).alias("host_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bind(F.transform("words", lambda w: F.xxhash64(w)), lambda keys: repeated_words(keys)).alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(line_key(host, line).alias("key"), F.length(line).alias("chars"))).alias("lines"))
    work = new_work_dir(spark, "line-quality")
    measured.write.option("compression", "zstd").parquet(f"{work}/documents")
    table = spark.read.parquet(f"{work}/documents")

    # Only on hosts with more texts than this does the share ask for more than the count.
    (table.groupBy("host_key").agg(F.count_distinct("text_key").alias("texts"))
     .where(F.col("texts") * max_share > max_documents).write.parquet(f"{work}/hosts"))
    hosts = spark.read.parquet(f"{work}/hosts")
    lines = table.select("row", "text_key", "host_key", F.explode("lines").alias("line")).select("row", "text_key", "host_key", "line.*")
    (lines.groupBy("key").agg(F.count_distinct("text_key").alias("documents"), F.min("host_key").alias("host_key"))
     .where(F.col("documents") > max_documents).join(hosts, "host_key", "left")
     .where(F.col("documents") > F.coalesce(F.col("texts") * max_share, F.lit(0.0))).select("key").write.parquet(f"{work}/boilerplate"))
    boilerplate = spark.read.parquet(f"{work}/boilerplate")
    removed = lines.join(boilerplate, "key", "left_semi").groupBy("row").agg(
        F.sum("chars").alias("boilerplate_chars"), F.collect_set("key").alias("removed"))

    line_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    kept_lines = F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("removed", line_key(host, line)))
    clean = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n"))
    left = F.col("line_chars") - F.col("boilerplate_chars")
    return (table.withColumn("line_chars", line_chars).drop("lines", "text_key", "host_key").join(removed, "row", "left")
            .withColumn("boilerplate_chars", F.coalesce("boilerplate_chars", F.lit(0)).cast("long"))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "boilerplate_chars", "line_chars", failed.alias("base_failed"),
                    (~failed & (left >= min_left * F.col("line_chars"))).alias("kept"), clean.alias("clean_text")))
