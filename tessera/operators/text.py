"""Word statistics over a DataFrame of text lines.

All counts are ``groupBy`` aggregates, computed partially on each input split
before the shuffle, so a very frequent word costs one partial count per split
rather than one hot task. Tokenizing is a JVM regular expression followed by
``explode``; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokenize import DELIMITER_RUN, ascii_words, delimiter_words
from tessera.operators.word_pairs import pair_counts
from tessera.session import cut_lineage

#: Characters of text whose words one task counts by document, about.
TASK_CHARACTERS = 8_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def tokens(lines: DataFrame, text: str = "line", *keep: str) -> DataFrame:
    """One row per delimiter word occurrence: the ``keep`` columns and ``word``.

    Splitting at delimiter runs leaves an empty piece only where a line starts
    or ends with a delimiter; those pieces are filtered after ``explode``,
    which stays in generated code (a lambda filter on the array would not).
    """
    pieces = lines.select(*keep, F.explode(F.split(F.col(text), DELIMITER_RUN)).alias("word"))
    return pieces.where(F.col("word") != "")


def tokenize_delimiters(lines: DataFrame, text: str = "line", line_id: str = "line_id") -> DataFrame:
    """``line_id, pos, word``: every delimiter word with its 1-based position."""
    return lines.select(line_id, F.posexplode(delimiter_words(F.col(text))).alias("p", "word")).select(
        line_id, (F.col("p") + 1).cast("int").alias("pos"), "word"
    )


def tokenize_ascii(lines: DataFrame, text: str = "line", line_id: str = "line_id") -> DataFrame:
    """``line_id, pos, word, word_length``: every ASCII word with its position and length."""
    return lines.select(line_id, F.posexplode(ascii_words(F.col(text))).alias("p", "word")).select(
        line_id,
        (F.col("p") + 1).cast("int").alias("pos"),
        "word",
        F.length("word").cast("int").alias("word_length"),
    )


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """``word, n``: case-sensitive frequency of every delimiter word."""
    return tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_length_histogram(lines: DataFrame, text: str = "line") -> DataFrame:
    """``word_length, n``: occurrences of ASCII words of each length."""
    lengths = lines.select(F.explode(F.transform(ascii_words(F.col(text)), lambda w: F.length(w))).alias("word_length"))
    return lengths.groupBy(F.col("word_length").cast("int").alias("word_length")).agg(F.count(F.lit(1)).alias("n"))


def _pairs(arr: Column) -> Column:
    n = F.size(arr)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(arr, 1, n - 1), F.slice(arr, 2, n - 1), lambda a, b: F.struct(a.alias("first"), b.alias("second"))),
    )


def bigram_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """``first, second, n``: adjacent delimiter-word pairs within a line."""
    pairs = lines.select(F.explode(_pairs(delimiter_words(F.col(text)))).alias("p"))
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def line_word_counts(lines: DataFrame, text: str = "line", line_id: str = "line_id") -> DataFrame:
    """The sparse line-by-word count matrix: ``line_id, word, c``."""
    return tokens(lines, text, line_id).groupBy(line_id, "word").agg(F.count(F.lit(1)).alias("c"))


def cooccurrence(lines: DataFrame, text: str = "line", line_id: str = "line_id") -> DataFrame:
    """``word1, word2, n`` = XᵀX of the line-by-word count matrix X, both orders.

    What is shuffled are words and the added-up pairs of short lines, so lines with thousands
    of words do not fill the disks with their pairs.
    """
    x = cut_lineage(line_word_counts(lines.where(F.col(line_id).isNotNull()), text, line_id))
    words = dense_rank_by(x.select("word").distinct(), "word", name="at").withColumn("at", F.col("at") - 1)
    return pair_counts(x.select(F.col(line_id).alias("line"), "word", "c"), cut_lineage(words))


def word_count_by(lines: DataFrame, key: str, text: str = "line") -> DataFrame:
    """``key, word, n``: word frequency within each value of ``key`` (e.g. a path)."""
    return tokens(lines, text, key).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def lines_by_document(lines: DataFrame, doc: str, text: str, task_characters: int = TASK_CHARACTERS) -> DataFrame:
    """``lines`` with those of a document in one task, which gets documents of about ``task_characters``."""
    characters = lines.agg(F.sum(F.length(text))).first()[0] or 0
    return lines.repartition(characters // task_characters + 1, doc)


def word_count_per_document(
    lines: DataFrame, doc: str = "path", text: str = "line", task_characters: int = TASK_CHARACTERS
) -> DataFrame:
    """``doc, word, n``: :func:`word_count_by` for a key with many small groups, such as documents.

    The lines of a document are brought together first. They take less room than its counted
    words would, and a task counts documents of about ``task_characters``, however large the
    corpus and its input splits are.
    """
    return word_count_by(lines_by_document(lines.select(doc, text), doc, text, task_characters), doc, text)


def word_count_by_shelf(lines: DataFrame, path: str = "path", text: str = "line") -> DataFrame:
    """``shelf, word, n, share``: word frequency within each folder that holds documents.

    The shelf is the name of the folder directly above a document, and empty without one.
    ``share`` is the part of all word occurrences of the shelf, which makes shelves of unequal
    size comparable.
    """
    shelf = F.regexp_extract(path, r"([^/]*)/[^/]*\z", 1)
    counts = word_count_by(lines.select(shelf.alias("shelf"), text), "shelf", text)
    totals = counts.groupBy("shelf").agg(F.sum("n").alias("total"))
    return counts.join(totals, "shelf").select("shelf", "word", "n", (F.col("n") / F.col("total")).alias("share"))


def document_frequency(lines: DataFrame, doc: str = "path", text: str = "line") -> DataFrame:
    """``word, docs, n``: distinct documents containing each word, and total occurrences."""
    per_doc = word_count_per_document(lines, doc, text)
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent words, ties broken by word bytes.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; the whole count table is never sorted.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    # the window sees at most k rows, so one partition for it is fine
    ranking = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "word", "n")


def dense_rank_by(df: DataFrame, key: str, parts: int | None = None, name: str = "ord") -> DataFrame:
    """Add ``name``: the 1-based position of ``key`` in ascending order, unique keys.

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted within partitions; each row's local
    position comes from ``monotonically_increasing_id`` and the partition
    offsets from a per-partition count (one row per partition, broadcast).
    """
    spark = df.sparkSession
    n_parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, key)
        .sortWithinPartitions(key)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    # freeze the ids: both uses below must see the same assignment
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition, so a single-partition window and a broadcast are bounded
    offsets = sizes.select(
        "_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def term_document_matrix(lines: DataFrame, doc: str = "path", text: str = "line") -> DataFrame:
    """``i, j, path, word, v``: document-by-word counts with byte-order row and column numbers."""
    counts = word_count_per_document(lines, doc, text)
    docs = dense_rank_by(lines.select(doc).distinct(), doc, name="i").withColumn("i", F.col("i") - 1)
    words = dense_rank_by(counts.select("word").distinct(), "word", name="j").withColumn("j", F.col("j") - 1)
    return counts.join(docs, doc).join(words, "word").select(
        "i", "j", F.col(doc).alias("path"), "word", F.col("n").cast("double").alias("v")
    )


def distinct_words_estimate(lines: DataFrame, text: str = "line", rsd: float = 0.01) -> DataFrame:
    """``distinct_words`` (HyperLogLog++ estimate, relative std ``rsd``) and exact ``words``."""
    t = tokens(lines, text)
    return t.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("words"),
    )


def heavy_hitters(lines: DataFrame, support: float = 0.001, text: str = "line") -> DataFrame:
    """``word, n_est`` for words making up at least ``support`` of all occurrences.

    One pass with a frequent-items sketch of fixed size, whatever the vocabulary. Estimates
    are never too low, and too high by at most a tenth of ``support`` of all occurrences; so no
    word with that share is missing, and none below nine tenths of it is reported. They are
    exact while the distinct words fit the sketch.
    """
    tracked = math.ceil(35 / support)  # the error is at most 3.5 / size of the sketch
    most = math.ceil(2 / support)  # more words cannot reach nine tenths of the support
    found = tokens(lines, text).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("*").alias("total")
    )
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= support * F.col("total"))
        .select(F.col("item").alias("word"), F.col("count").cast("double").alias("n_est"))
    )


def keywords(lines: DataFrame, per_document: int = 10, path: str = "path", text: str = "line") -> DataFrame:
    """``path, rank, word, n, score``: the words that characterise each document.

    A word scores its ``n`` occurrences in the document times the logarithm of all documents
    over those that hold it, so words found in every document never appear. Equal scores
    (to 9 decimals) rank by word. A document's best words are picked before the shuffle too,
    so even one with a very large vocabulary sends few rows.
    """
    counts = cut_lineage(word_count_by(lines, path, text))
    documents = lines.agg(F.count_distinct(path)).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("docs")).where(F.col("docs") < documents)
    score = F.col("n") * F.log(F.lit(float(documents)) / F.col("docs"))
    scored = counts.join(spread, "word").select(path, "word", "n", score.alias("score"))
    best_first = Window.partitionBy(path).orderBy(F.round("score", 9).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= per_document)
    return ranked.select(path, "rank", "word", "n", "score")
