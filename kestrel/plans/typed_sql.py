"""SQL views that type the CSV-born tables the way :mod:`kestrel.sources.tables` does.

They serve as the shared start of the expected-result SQL kept beside each job,
which tests run in DuckDB over the raw tables to check the Spark jobs.
"""

INTEGER_FULL = r"[+-]?[0-9]+"
DECIMAL_FULL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _long(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{INTEGER_FULL}') THEN TRY_CAST({c} AS BIGINT) END"


def _double(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_FULL}') THEN TRY_CAST({c} AS DOUBLE) END"


TYPED_RATINGS = f"""typed_ratings AS (
  SELECT {_long('userId')} AS userId, {_long('movieId')} AS movieId,
         {_double('rating')} AS rating, {_long('"timestamp"')} AS "timestamp"
  FROM ratings)"""

TYPED_MOVIES = f"""typed_movies AS (
  SELECT {_long('movieId')} AS movieId, title, genres FROM movies)"""

TYPED_LINKS = f"""typed_links AS (
  SELECT {_long('movieId')} AS movieId, imdbId, {_long('tmdbId')} AS tmdbId FROM movie_links)"""

# Edge lines: trailing spaces dropped, split at every single space.
EDGE_FIELDS = "string_split(rtrim(value, ' '), ' ')"
PARSED_EDGES = f"""parsed_edges AS (
  SELECT {EDGE_FIELDS}[1] AS src, {EDGE_FIELDS}[2] AS dst FROM link_lines)"""
DISTINCT_EDGES = """distinct_edges AS (SELECT DISTINCT src, dst FROM parsed_edges)"""

# Tokens: an empty line is one empty token, a line of spaces only has none.
TOKENS_OF_VALUE = (
    "CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

# People lines: name and age are the first two comma fields, trimmed of
# characters up to U+0020.
_PEOPLE_FIELD = "regexp_replace(string_split(value, ',')[{i}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
PEOPLE_NAME = _PEOPLE_FIELD.format(i=1)
PEOPLE_AGE_TEXT = _PEOPLE_FIELD.format(i=2)
NUMBERED_PEOPLE = f"""numbered_people AS (
  SELECT CAST(row_number() OVER () AS BIGINT) AS id, {PEOPLE_NAME} AS name,
         CAST({PEOPLE_AGE_TEXT} AS INTEGER) AS age
  FROM people_lines)"""
