"""Word statistics reports over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``; ``data_dir`` holds ``text_lines.parquet``
(``line_id, path, line_no, line``) or ``documents.parquet`` (``doc_id, text, ...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as X
from tessera.plans.word_index import read_index, write_index
from tessera.session import read_table, scratch_path
from tessera.sinks.files import read_count_lines, write_count_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every delimiter word over all text lines."""
    return X.word_count(_lines(spark, data_dir))


def word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of ASCII words of each length over all text lines."""
    return X.word_length_histogram(_lines(spark, data_dir))


def delimiter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delimiter word of every line with its position."""
    return X.tokenize_delimiters(_lines(spark, data_dir))


def ascii_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ASCII word of every line with its position and length."""
    return X.tokenize_ascii(_lines(spark, data_dir))


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each ordered pair of adjacent words within a line."""
    return X.bigram_count(_lines(spark, data_dir))


def cooccurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word co-occurrence counts within lines (XᵀX of the line-by-word matrix)."""
    return X.cooccurrence(_lines(spark, data_dir))


def word_counts_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word within each document path."""
    return X.word_count_per_document(_lines(spark, data_dir), "path")


def word_counts_per_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of every word within each shelf, the folder above a document."""
    return X.word_count_by_shelf(_lines(spark, data_dir))


def indexed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of all words, written in its layout for lookups and read back."""
    out = scratch_path(spark, "word-index")
    write_index(_lines(spark, data_dir), out)
    return read_index(spark, out)


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct documents containing each word, and its total occurrences."""
    return X.document_frequency(_lines(spark, data_dir), "path")


def top_100_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words, ranked by count then word bytes."""
    return X.top_words(word_counts(spark, data_dir), 100)


def counts_in_byte_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with ``ord``, the position of the word in UTF-8 byte order."""
    ranked = X.dense_rank_by(word_counts(spark, data_dir), "word")
    return ranked.select("ord", "word", "n")


def term_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse document-by-word count matrix with byte-order row and column numbers."""
    return X.term_document_matrix(_lines(spark, data_dir), "path")


def distinct_word_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++) and exact occurrences."""
    return X.distinct_words_estimate(_lines(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all word occurrences, with their counts."""
    return X.heavy_hitters(_lines(spark, data_dir), 0.001)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that characterise each document path best."""
    return X.keywords(_lines(spark, data_dir))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the ``text`` column of the documents table."""
    return X.word_count(read_table(spark, data_dir, "documents"), "text")


def document_word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-length histogram over the ``text`` column of the documents table."""
    return X.word_length_histogram(read_table(spark, data_dir, "documents"), "text")


def count_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>n`` lines to a new folder, read back as lines."""
    out = scratch_path(spark, "word-count-lines")
    write_count_lines(word_counts(spark, data_dir), "word", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count job: count all words and write them sorted to a new folder.

    Returns the written folder read back as ``word, n``.
    """
    from tessera.plans.jobs import run_word_count

    out = scratch_path(spark, "word-count")
    run_word_count(_lines(spark, data_dir), out, text="line")
    return read_count_lines(spark, out, "word")


def word_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word length job: histogram of ASCII word lengths written in length order."""
    from tessera.plans.jobs import run_word_length

    out = scratch_path(spark, "word-length")
    run_word_length(_lines(spark, data_dir), out, text="line")
    return read_count_lines(spark, out, "word_length", "int")


# DuckDB SQL stating the expected result over the same tables (views named after them); the tests compare.

DELIMITER_WORD_RE = r"[^ \t\n\r.,:;!?*(){}\[\]]+"
ASCII_WORD_RE = r"[A-Za-z0-9_]+"

WORD_COUNT_SQL = (
    "SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '"
    + DELIMITER_WORD_RE
    + "')) AS word FROM text_lines) GROUP BY 1"
)

WORD_LENGTHS_SQL = (
    "SELECT length(word)::INT AS word_length, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '"
    + ASCII_WORD_RE
    + "')) AS word FROM text_lines) GROUP BY 1"
)

DOCUMENT_WORD_COUNT_SQL = WORD_COUNT_SQL.replace("(line,", "(text,").replace("FROM text_lines", "FROM documents")
DOCUMENT_WORD_LENGTHS_SQL = WORD_LENGTHS_SQL.replace("(line,", "(text,").replace("FROM text_lines", "FROM documents")

WORD_COUNT_PER_PATH_SQL = (
    "SELECT path, word, count(*) AS n FROM (SELECT path, unnest(regexp_extract_all(line, '"
    + DELIMITER_WORD_RE
    + "')) AS word FROM text_lines) GROUP BY 1, 2"
)

DOCUMENT_FREQUENCY_SQL = (
    "SELECT word, count(DISTINCT path) AS docs, count(*) AS n FROM (SELECT path, unnest(regexp_extract_all(line, '"
    + DELIMITER_WORD_RE
    + "')) AS word FROM text_lines) GROUP BY 1"
)

DELIMITER_TOKENS_SQL = (
    "SELECT line_id, pos::INT AS pos, word FROM (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos "
    "FROM (SELECT line_id, regexp_extract_all(line, '" + DELIMITER_WORD_RE + "') AS w FROM text_lines))"
)

ASCII_TOKENS_SQL = (
    "SELECT line_id, pos::INT AS pos, word, length(word)::INT AS word_length FROM (SELECT line_id, unnest(w) AS word, "
    "generate_subscripts(w, 1) AS pos FROM (SELECT line_id, regexp_extract_all(line, '" + ASCII_WORD_RE + "') AS w FROM text_lines))"
)

BIGRAMS_SQL = (
    "WITH t AS (" + DELIMITER_TOKENS_SQL + ") "
    "SELECT a.word AS first, b.word AS second, count(*) AS n FROM t a JOIN t b ON a.line_id = b.line_id AND b.pos = a.pos + 1 "
    "GROUP BY 1, 2"
)

TOP_100_WORDS_SQL = (
    "SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n FROM (" + WORD_COUNT_SQL + ") "
    "ORDER BY n DESC, word LIMIT 100"
)

COUNTS_IN_BYTE_ORDER_SQL = "SELECT row_number() OVER (ORDER BY word) AS ord, word, n FROM (" + WORD_COUNT_SQL + ")"

COUNT_LINES_SQL = "SELECT word || chr(9) || n::VARCHAR AS line FROM (" + WORD_COUNT_SQL + ")"

COOCCURRENCE_SQL = (
    "WITH x AS (SELECT line_id, word, count(*) AS c FROM (" + DELIMITER_TOKENS_SQL + ") GROUP BY 1, 2) "
    "SELECT a.word AS word1, b.word AS word2, sum(a.c * b.c) AS n FROM x a JOIN x b USING (line_id) GROUP BY 1, 2"
)

TERM_DOCUMENT_SQL = (
    "WITH c AS (" + WORD_COUNT_PER_PATH_SQL + "), "
    "d AS (SELECT path, row_number() OVER (ORDER BY path) - 1 AS i FROM (SELECT DISTINCT path FROM text_lines)), "
    "w AS (SELECT word, row_number() OVER (ORDER BY word) - 1 AS j FROM (SELECT DISTINCT word FROM c)) "
    "SELECT d.i, w.j, c.path, c.word, c.n::DOUBLE AS v FROM c JOIN d USING (path) JOIN w USING (word)"
)

FREQUENT_WORDS_SQL = (
    "WITH c AS (" + WORD_COUNT_SQL + ") SELECT word, n::DOUBLE AS n_est FROM c "
    "WHERE n >= 0.001 * (SELECT sum(n) FROM c)"
)

TEXT_LINES_AS_FILES_SQL = r"""
SELECT path, unnest(s[1:len(s) - 1]) AS line FROM (
  SELECT path, string_split_regex(coalesce(line, '') || chr(10), '\r\n|\r|\n') AS s FROM text_lines)
"""

WORD_COUNT_PER_SHELF_SQL = (
    "WITH c AS (SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS shelf, word, sum(n)::BIGINT AS n FROM ("
    + WORD_COUNT_PER_PATH_SQL
    + ") GROUP BY 1, 2) SELECT shelf, word, n, n / sum(n) OVER (PARTITION BY shelf) AS share FROM c"
)

WORD_INDEX_SQL = (
    "SELECT word, path, list_sort(list(DISTINCT line_no)) AS lines FROM (SELECT path, line_no, unnest(regexp_extract_all(line, '"
    + DELIMITER_WORD_RE
    + "')) AS word FROM text_lines) GROUP BY 1, 2"
)

DOCUMENT_KEYWORDS_SQL = (
    "WITH c AS (" + WORD_COUNT_PER_PATH_SQL + "), "
    "d AS (SELECT word, count(*) AS docs FROM c GROUP BY 1), "
    "s AS (SELECT c.path, c.word, c.n, c.n * ln((SELECT count(DISTINCT path) FROM text_lines) / d.docs) AS score FROM c JOIN d USING (word)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, word) AS rank FROM s WHERE score > 0) "
    "SELECT path, rank::INT AS rank, word, n, score FROM r WHERE rank <= 10"
)
