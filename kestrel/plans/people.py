"""People-record jobs: numbered text records, adults, accounts, age statistics, JSON people.

A people line is ``name, age``: the first two comma fields, each trimmed of
characters up to U+0020. The age must be decimal integer text; a line
without one fails the job, because a silently dropped person would shift
every statistic.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.functions.numbers import required, to_int, to_long
from kestrel.functions.text import comma_fields, strip_controls
from kestrel.operators.numbering import numbered_lines
from kestrel.plans.typed_sql import NUMBERED_PEOPLE, PEOPLE_AGE_TEXT, PEOPLE_NAME
from kestrel.runtime import run_dir
from kestrel.sources.json_lines import PERSON_JSON_SCHEMA, split_json_lines
from kestrel.sources.lines import load_lines
from kestrel.sources.sinks import write_parquet
from kestrel.sources.tables import read_csv_text, table_path

ADULT_AGE = 21

# The declared record of the plain people table: a name and a required age.
PERSON_SCHEMA = StructType([StructField("name", StringType(), True), StructField("age", LongType(), False)])


def parse_people(lines: DataFrame, age_type: str = "int", column: str = "value") -> DataFrame:
    """``name`` and ``age`` of every line; other columns of ``lines`` are kept in front."""
    fields = comma_fields(F.col(column))
    age_text = strip_controls(F.get(fields, 1))
    typed = to_int(age_text) if age_type == "int" else to_long(age_text)
    age = required(typed, F.col(column), "people line without an integer age")
    keep = [c for c in lines.columns if c != column]
    return lines.select(*keep, strip_controls(F.get(fields, 0)).alias("name"), age.alias("age"))


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``schema`` to the columns of ``df`` by position, failing on nulls in required fields."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {df.columns}")
    out = []
    for column, field in zip(df.columns, schema.fields):
        value = F.col(column).cast(field.dataType)
        if not field.nullable:
            value = required(value, F.col(column), f"null in required field {field.name}")
            # The check leaves no null; a default lets the planner know it too.
            value = F.coalesce(value, F.lit(0).cast(field.dataType))
        out.append(value.alias(field.name))
    return df.select(*out)


def numbered_people(spark: SparkSession, path: str) -> DataFrame:
    """People of a text file or Parquet text table, ``id`` being the 1-based line number in stored order."""
    return parse_people(numbered_lines(spark, path))


def adults(people: DataFrame) -> DataFrame:
    """People strictly older than 21."""
    return people.filter(F.col("age") > ADULT_AGE)


def people_accounts(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """People with each of their e-mail accounts, matched on the line-number id."""
    return people.join(accounts.select("id", "email"), "id").select("id", "name", "age", "email")


def age_stats(people: DataFrame) -> DataFrame:
    """One row: minimum, maximum and mean age (the mean as a double)."""
    return people.agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), F.avg("age").alias("avg_age")
    )


def age_histogram(people: DataFrame) -> DataFrame:
    """People per age."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def age_sum_of_squares(people: DataFrame) -> DataFrame:
    """Sum of age squared, widened to bigint before multiplying; 0 for no people."""
    age = F.col("age").cast("bigint")
    return people.agg(F.coalesce(F.sum(age * age), F.lit(0).cast("bigint")).alias("sum_of_squares"))


def people_profile(spark: SparkSession, lines_path: str, accounts: DataFrame, output_root: str) -> DataFrame:
    """Number and parse people lines, then save adults, accounts, age statistics and histogram.

    The side outputs use all people, not only adults. The numbered people
    are persisted because five outputs read them. Returns the numbered people.
    """
    people = numbered_people(spark, lines_path).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet(adults(people), f"{output_root}/adults")
    write_parquet(people_accounts(people, accounts), f"{output_root}/people_accounts")
    write_parquet(age_stats(people), f"{output_root}/age_stats")
    write_parquet(age_histogram(people), f"{output_root}/age_histogram")
    write_parquet(people, f"{output_root}/numbered_people")
    people.unpersist()
    return spark.read.parquet(f"{output_root}/numbered_people")


def summary_sentence(sum_of_squares: DataFrame) -> DataFrame:
    """The sum of squares as one sentence in a ``value`` column."""
    sentence = F.format_string("The sum of the squares of all ages is %d", F.col("sum_of_squares"))
    return sum_of_squares.select(sentence.alias("value"))


def summary_export(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Save the sum of squares of all ages as a one-line JSON summary; fails if the path exists."""
    summary = summary_sentence(age_sum_of_squares(parse_people(lines)))
    summary.write.mode("errorifexists").json(output_path)
    return spark.read.schema(summary.schema).json(output_path)


# --- JSON people ------------------------------------------------------------------


def people_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid people as ``age bigint, name string``, invalid lines as stored)."""
    return split_json_lines(lines, PERSON_JSON_SCHEMA)


# --- jobs over a data set folder ---------------------------------------------------
# Each NAME_job(spark, data_dir) reads the tables it needs from a data set
# folder of one Parquet table per name and runs NAME above on them.


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail accounts by person number; those of a CSV file are typed, and an id that is no number is null."""
    path = table_path(spark, data_dir, "accounts")
    if path.endswith(".csv"):
        raw = read_csv_text(spark, path, ("id", "email"), escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        return raw.select(to_long("id").alias("id"), "email")
    return spark.read.parquet(path)


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_people(spark, table_path(spark, data_dir, "people_lines"))


def numbered_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _people(spark, data_dir)


def adults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adults(_people(spark, data_dir))


def people_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_accounts(_people(spark, data_dir), load_accounts(spark, data_dir))


def age_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_stats(parse_people(load_lines(spark, data_dir, "people_lines")))


def age_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_histogram(parse_people(load_lines(spark, data_dir, "people_lines")))


def age_sum_of_squares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_sum_of_squares(parse_people(load_lines(spark, data_dir, "people_lines")))


def people_profile_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    return people_profile(
        spark,
        table_path(spark, data_dir, "people_lines"),
        load_accounts(spark, data_dir),
        output_root or run_dir(spark, "people_profile"),
    )


def people_dataframes_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Adults of the plain people table as ``name, age bigint not null``; JSON people saved alongside."""
    root = output_root or run_dir(spark, "people_dataframes")
    parsed = parse_people(load_lines(spark, data_dir, "people_lines"), age_type="long")
    people = conform_by_position(parsed.select("name", "age"), PERSON_SCHEMA)
    valid_json, _ = people_json(load_lines(spark, data_dir, "person_json_lines"))
    write_parquet(valid_json, f"{root}/json_people")
    return adults(people)


def summary_export_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    root = output_root or run_dir(spark, "summary_export")
    return summary_export(spark, load_lines(spark, data_dir, "people_lines"), f"{root}/summary")


def people_json_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_json(load_lines(spark, data_dir, "person_json_lines"))[0]


def people_json_quarantine_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Invalid JSON people lines, written to a quarantine table and read back."""
    root = output_root or run_dir(spark, "people_json_quarantine")
    _, invalid = people_json(load_lines(spark, data_dir, "person_json_lines"))
    write_parquet(invalid, f"{root}/quarantined_people")
    return spark.read.parquet(f"{root}/quarantined_people")


# --- expected-result SQL (DuckDB, over the raw tables) -----------------------------------

_PEOPLE = f"""parsed_people AS (
  SELECT {PEOPLE_NAME} AS name, CAST({PEOPLE_AGE_TEXT} AS INTEGER) AS age FROM people_lines)"""

NUMBERED_PEOPLE_SQL = f"WITH {NUMBERED_PEOPLE} SELECT id, name, age FROM numbered_people"

ADULTS_SQL = f"WITH {NUMBERED_PEOPLE} SELECT id, name, age FROM numbered_people WHERE age > 21"

PEOPLE_ACCOUNTS_SQL = f"""WITH {NUMBERED_PEOPLE}
SELECT p.id, p.name, p.age, a.email FROM numbered_people p JOIN accounts a ON p.id = a.id
"""

AGE_STATS_SQL = f"""WITH {_PEOPLE}
SELECT min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age FROM parsed_people
"""

AGE_HISTOGRAM_SQL = f"WITH {_PEOPLE} SELECT age, CAST(count(*) AS BIGINT) AS count FROM parsed_people GROUP BY age"

AGE_SUM_OF_SQUARES_SQL = f"""WITH {_PEOPLE}
SELECT CAST(coalesce(sum(CAST(age AS BIGINT) * age), 0) AS BIGINT) AS sum_of_squares FROM parsed_people
"""

PEOPLE_PROFILE_SQL = NUMBERED_PEOPLE_SQL

SUMMARY_EXPORT_SQL = f"""WITH {_PEOPLE}
SELECT printf('The sum of the squares of all ages is %d', coalesce(sum(CAST(age AS BIGINT) * age), 0)) AS value
FROM parsed_people
"""

PEOPLE_DATAFRAMES_SQL = f"""WITH {_PEOPLE}
SELECT name, CAST(age AS BIGINT) AS age FROM parsed_people WHERE age > 21
"""

PEOPLE_JSON_LOAD_SQL = """
SELECT TRY_CAST(json_extract(value, '$.age') AS BIGINT) AS age, json_extract_string(value, '$.name') AS name
FROM person_json_lines
WHERE coalesce(try(json_valid(value)) AND try(json_type(value)) = 'OBJECT', false)
"""

PEOPLE_JSON_QUARANTINE_SQL = """
SELECT value FROM person_json_lines
WHERE NOT coalesce(try(json_valid(value)) AND try(json_type(value)) = 'OBJECT', false)
"""
