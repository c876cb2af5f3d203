"""Text-table jobs: line counts and numbers, tokens, word frequencies and estimates.

Tokens are the words of a line split at single U+0020 spaces (see
:func:`kestrel.functions.text.space_tokens`). Word frequencies are steeply
skewed, so every count is a ``groupBy`` aggregate that combines on the map
side: a word that fills a third of the text sends one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import space_tokens, upper_text
from kestrel.operators.numbering import first_parquet_rows, numbered_lines
from kestrel.operators.topk import top_k
from kestrel.plans.typed_sql import TOKENS_OF_VALUE
from kestrel.sources.lines import load_lines
from kestrel.sources.tables import table_path

# Relative standard deviation of the distinct-word sketch; 2% is four deviations.
DISTINCT_RSD = 0.005
# Heavy hitters: words holding at least this share of all tokens are reported.
# It sits between the share that must be reported (0.2%) and the share that
# must not be (0.1%), so exact counts separate the two with margin.
HEAVY_HITTER_SUPPORT = 0.0015


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token, column ``value``."""
    return lines.select(F.explode(space_tokens(F.col(column))).alias("value"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of every distinct token."""
    return words(lines, column).groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def tokenize_numbered(numbered: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per token with its line number and 1-based place in the line."""
    exploded = numbered.select(
        F.col(id_column).alias("line_no"), F.posexplode(space_tokens(F.col("value"))).alias("pos", "value")
    )
    return exploded.select("line_no", (F.col("pos") + 1).cast("int").alias("position"), "value")


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties in code-point order, ranked 1 to k."""
    ranked = top_k(word_count(lines), [F.desc("count"), F.asc("value")], k, rank_name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "value", "count")


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++)."""
    return words(lines).agg(F.approx_count_distinct("value", DISTINCT_RSD).cast("bigint").alias("words"))


def heavy_hitter_words(lines: DataFrame, support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Tokens whose count is at least ``support`` of all tokens, with their counts.

    The total needs no shuffle: it adds up the number of tokens of each line.
    The counts combine on the map side, so only reduced rows are shuffled.
    """
    total = lines.agg(F.coalesce(F.sum(F.size(space_tokens(F.col("value")))), F.lit(0))).first()[0]
    return word_count(lines).filter(F.col("count") >= F.lit(support * total))


def line_count(lines: DataFrame) -> DataFrame:
    """One row: the number of lines, empty and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


def upper_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every line upper-cased with the full Unicode mapping."""
    return lines.select(upper_text(F.col(column)).alias("value"))


# --- jobs over a data set folder ---------------------------------------------------
# Each NAME_job(spark, data_dir) reads the tables it needs from a data set
# folder of one Parquet table per name and runs NAME above on them.


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir, "word_lines")


def line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_count(_lines(spark, data_dir))


def line_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_lines(spark, table_path(spark, data_dir, "word_lines"))


def upper_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upper_lines(_lines(spark, data_dir))


def preview_lines_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in stored order, numbered 1 to n."""
    first = first_parquet_rows(spark, table_path(spark, data_dir, "word_lines"), n, ["value", "received_at"], "position")
    return first.select(F.col("position").cast("int").alias("position"), "value", "received_at")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(_lines(spark, data_dir))


def tokenize_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_numbered(numbered_lines(spark, table_path(spark, data_dir, "word_lines")))


def top_words_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_words(_lines(spark, data_dir), k)


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, data_dir))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_words(_lines(spark, data_dir))


# --- expected-result SQL (DuckDB, over the raw tables) -----------------------------------

_TOKENS = f"tokens AS (SELECT unnest({TOKENS_OF_VALUE}) AS value FROM word_lines)"

LINE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS lines FROM word_lines"

LINE_NUMBERS_SQL = "SELECT CAST(row_number() OVER () AS BIGINT) AS id, value FROM word_lines"

PREVIEW_LINES_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, value, received_at FROM word_lines LIMIT 20
"""

WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT value, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY value"

TOKENIZE_LINES_SQL = f"""
WITH numbered AS (SELECT CAST(row_number() OVER () AS BIGINT) AS line_no, value FROM word_lines)
SELECT line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS value
FROM (SELECT line_no, {TOKENS_OF_VALUE} AS t FROM numbered)
"""

TOP_WORDS_SQL = f"""WITH {_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, value) AS INTEGER) AS rank, value,
       CAST(count(*) AS BIGINT) AS count
FROM tokens GROUP BY value ORDER BY count(*) DESC, value LIMIT 20
"""
