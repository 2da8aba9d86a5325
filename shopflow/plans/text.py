"""Text-line jobs: trimmed length, line features, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import control_trim, space_tokens
from shopflow.session import work_dir
from shopflow.sinks.files import write_text_lines
from shopflow.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def line_trimmed_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of each line once U+0000 to U+0020 are removed from both ends."""
    return _lines(spark, tables_dir).select("line_id", F.length(control_trim("line")).alias("trimmed_length"))


def line_features(spark: SparkSession, tables_dir: str, term: str = "Scala") -> DataFrame:
    """Upper-case line, whether it contains ``term`` (case-sensitive) and its length in code points."""
    return _lines(spark, tables_dir).select(
        "line_id",
        F.upper("line").alias("upper_line"),
        F.col("line").contains(term).alias("has_term"),
        F.length("line").alias("line_length"),
    )


def tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated token: line_id, 1-based position, word."""
    return lines.select("line_id", F.posexplode(space_tokens("line")).alias("pos", "word")).select(
        "line_id", (F.col("pos") + 1).alias("position"), "word"
    )


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with the count 1."""
    return tokens(_lines(spark, tables_dir)).withColumn("one", F.lit(1))


def token_term_filter(spark: SparkSession, tables_dir: str, term: str = "the", mode: str = "equals") -> DataFrame:
    """Tokens equal to ``term`` (mode ``equals``) or containing it (mode ``contains``)."""
    toks = tokens(_lines(spark, tables_dir))
    if mode == "equals":
        return toks.where(F.col("word") == term)
    if mode == "contains":
        return toks.where(F.col("word").contains(term))
    raise ValueError("mode must be 'equals' or 'contains'")


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token (exact text), combined map-side before the shuffle."""
    return lines.select(F.explode(space_tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    return count_words(_lines(spark, tables_dir))


def word_count_text_export(
    spark: SparkSession, tables_dir: str, target: str | None = None, files: int = 1
) -> DataFrame:
    """Write the word counts as text lines ``(word,count)`` into ``target`` and read them back."""
    target = target or work_dir(spark, "word_count_text")
    counts = word_count(spark, tables_dir)
    lines = counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("value")
    )
    write_text_lines(lines, target, files)
    # Whole files per task: a word may hold a line break, which must not split its line.
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))


# Expected-result SQL (DuckDB dialect) used by tests to check the jobs above. DuckDB upper-cases 'ß'
# to 'ẞ' where Spark (full Unicode case mapping) gives 'SS', so the SQL maps it first.
_TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT line_id,
             CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS t
      FROM text_lines) s
"""

LINE_TRIMMED_LENGTH_SQL = """
SELECT line_id, CAST(length(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS INTEGER) AS trimmed_length
FROM text_lines
"""

LINE_FEATURES_SQL = """
SELECT line_id, upper(replace(line, 'ß', 'SS')) AS upper_line, contains(line, 'Scala') AS has_term,
       CAST(length(line) AS INTEGER) AS line_length
FROM text_lines
"""

LINE_TOKENS_SQL = f"SELECT line_id, position, word, 1 AS one FROM ({_TOKENS_SQL}) x"

TOKEN_TERM_FILTER_SQL = f"SELECT line_id, position, word FROM ({_TOKENS_SQL}) x WHERE word = 'the'"

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS count FROM ({_TOKENS_SQL}) x GROUP BY word"

WORD_COUNT_TEXT_EXPORT_SQL = (
    f"SELECT '(' || word || ',' || CAST(COUNT(*) AS VARCHAR) || ')' AS line FROM ({_TOKENS_SQL}) x GROUP BY word"
)


# A letter or decimal digit of any script, and what follows it directly, combining marks included.
WORD_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that set it apart: used often there, and in few other files.

    A word's score is its uses in the file times the logarithm of all files over the files with the word. Case and
    punctuation don't matter. Equal scores are ordered by word. Files without words have no rows but count as files.
    """
    words = lines.select("file_name", F.explode(F.regexp_extract_all(F.lower("line"), F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    uses = words.groupBy("file_name", "word").agg(F.count("*").alias("uses"))
    files = uses.groupBy("word").agg(F.count("*").alias("files"))
    n = lines.select(F.count_distinct("file_name").alias("n")).scalar()
    scored = uses.join(files, "word").withColumn("score", F.round(F.col("uses") * F.log(n / F.col("files")), 6))
    place = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), "word"))
    return scored.withColumn("place", place).where(F.col("place") <= k).select("file_name", "place", "word", "uses", "files", "score")


def note_file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of each note file, to label and search the files by."""
    return file_keywords(_lines(spark, tables_dir))


NOTE_FILE_KEYWORDS_SQL = f"""
WITH uses AS (SELECT file_name, word, COUNT(*) AS uses
              FROM (SELECT file_name, unnest(regexp_extract_all(lower(line), '{WORD_PATTERN}')) AS word FROM text_lines) GROUP BY 1, 2),
files AS (SELECT word, COUNT(*) AS files FROM uses GROUP BY 1),
scored AS (SELECT file_name, word, uses, files,
                  ROUND(uses * ln((SELECT COUNT(DISTINCT file_name) FROM text_lines) / files), 6) AS score FROM uses JOIN files USING (word))
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS place, word, uses, files, score
FROM scored QUALIFY place <= 10
"""
