"""Jobs over located temperature readings and the location dictionary.

``readings(reading_date, location_id, temperature)`` holds the fields of a
tab-separated file as text; ``locations(location_id, name, updated_at)`` is a
small dictionary with occasional later renames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import with_ymd
from tessera.functions.numbers import integer_text
from tessera.operators.lookup import SortedFile, enrich_partitions, write_sorted_file
from tessera.operators.relational import dictionary_join, latest_per_key
from tessera.operators.topn import secondary_sort, top_n_per_group
from tessera.session import new_run_dir, read_table
from tessera.sources import files

def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a real calendar date and an integer temperature.

    Adds year, month (1-12), day and ``value``; malformed rows are dropped,
    repeated rows stay.
    """
    parsed = with_ymd(readings.select("reading_date", "location_id", "temperature"), "reading_date")
    return (
        parsed.select("year", "month", "day", "location_id", integer_text(F.col("temperature"), trim=True).alias("value"))
        .where(F.col("year").isNotNull() & F.col("value").isNotNull())
    )


def top_readings(readings: DataFrame, locations: DataFrame, n: int = 2) -> DataFrame:
    """The n highest readings of each (year, month) with their location name.

    Ties go to the earlier day, then the smaller location id as text.  The
    limit runs before the dictionary join, and the join keeps readings whose
    location is unknown (null name).
    """
    best = top_n_per_group(
        valid_readings(readings), ["year", "month"],
        [F.desc("value"), F.asc("day"), F.asc("location_id")], n,
    )
    named = dictionary_join(best, locations, "location_id", "name", "updated_at")
    return named.select("year", "month", "day", F.col("name").alias("location"), "value")


def top_days(readings: DataFrame, n: int = 2) -> DataFrame:
    """The n hottest distinct days of each (year, month), by the day's maximum."""
    per_day = valid_readings(readings).groupBy("year", "month", "day").agg(F.max("value").alias("value"))
    return top_n_per_group(per_day, ["year", "month"], [F.desc("value"), F.asc("day")], n)


def reading_label_lines(top: DataFrame) -> DataFrame:
    """``y-m-d@location<TAB>value`` text lines; an unknown location prints empty."""
    label = F.concat_ws("-", "year", "month", "day")
    return top.select(F.concat(label, F.lit("@"), F.coalesce("location", F.lit("")), F.lit("\t"), F.col("value").cast("string")).alias("value"))


# ---------------------------------------------------------------- jobs


def partition_lookup_enrich(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reading with its location's latest name, looked up in a sorted
    file that each partition opens once."""
    out = out_dir or new_run_dir(spark, "partition_lookup_enrich")
    names = latest_per_key(read_table(spark, data_dir, "locations"), "location_id", "updated_at", ["name"])
    path = write_sorted_file(names, f"{out}/names", "location_id", "name")
    readings = read_table(spark, data_dir, "readings").select("reading_date", "location_id", "temperature")
    return enrich_partitions(readings, lambda: SortedFile(path), "location_id", "location")


def monthly_top_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 2) -> DataFrame:
    """Two highest readings per year and month, named from the dictionary.

    Writes the result as Parquet and as ``y-m-d@location<TAB>value`` text
    lines (replacing earlier output), then returns the stored rows.
    """
    out = out_dir or new_run_dir(spark, "monthly_top_readings")
    top = top_readings(read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "locations"), n)
    stored = files.materialize(top, f"{out}/rows")
    files.write_lines(reading_label_lines(stored), f"{out}/text")
    return stored


def monthly_top_days(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Two hottest distinct days of each year and month."""
    return top_days(read_table(spark, data_dir, "readings"), n)


def reading_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of each reading whose date parses; others skipped."""
    r = read_table(spark, data_dir, "readings").select("reading_date")
    return with_ymd(r, "reading_date").where(F.col("year").isNotNull())


def readings_sorted_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid readings written as files partitioned by year, each file sorted
    by month ascending then temperature descending; returns the rows read back."""
    out = out_dir or new_run_dir(spark, "readings_sorted_export")
    rows = valid_readings(read_table(spark, data_dir, "readings")).select(
        "year", "month", "day", "location_id", F.col("value").alias("temperature"))
    laid_out = secondary_sort(rows, ["year"], [F.asc("month"), F.desc("temperature")])
    laid_out.write.mode("overwrite").partitionBy("year").parquet(f"{out}/by_year")
    stored = "month int, day int, location_id string, temperature int, year int"
    back = spark.read.schema(stored).parquet(f"{out}/by_year")
    return back.select(F.col("year").cast("int"), "month", "day", "location_id", "temperature")


def readings_format_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy readings to Parquet, ORC and tab-separated text; return the Parquet copy."""
    out = out_dir or new_run_dir(spark, "readings_format_conversion")
    src = files.table_source(data_dir, "readings")
    files.convert_format(spark, src, "parquet", f"{out}/parquet", "parquet")
    files.convert_format(spark, src, "parquet", f"{out}/orc", "orc")
    files.convert_format(spark, src, "parquet", f"{out}/text", "text", sep="\t")
    return spark.read.parquet(f"{out}/parquet")


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with exact duplicate rows removed (nulls equal nulls)."""
    return read_table(spark, data_dir, "readings").distinct()


# ------------------------------------------------ SQL statements of the results
# DuckDB statements over views named after the tables; the tests compare the
# jobs above with them.

VALID_READINGS_SQL = r"""
WITH parts AS (
  SELECT location_id,
         try_cast(nullif(regexp_extract(trim(reading_date), '^([0-9]+)-([0-9]+)-([0-9]+)([ T].*)?$', 1), '') AS INTEGER) AS y,
         try_cast(nullif(regexp_extract(trim(reading_date), '^([0-9]+)-([0-9]+)-([0-9]+)([ T].*)?$', 2), '') AS INTEGER) AS m,
         try_cast(nullif(regexp_extract(trim(reading_date), '^([0-9]+)-([0-9]+)-([0-9]+)([ T].*)?$', 3), '') AS INTEGER) AS d,
         CASE WHEN regexp_matches(trim(temperature), '^[+-]?[0-9]+$') THEN try_cast(trim(temperature) AS INTEGER) END AS value
  FROM readings
)
SELECT y AS year, m AS month, d AS day, location_id, value
FROM parts
WHERE value IS NOT NULL AND try(make_date(y, m, d)) IS NOT NULL
"""

MONTHLY_TOP_READINGS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
names AS (SELECT location_id, first(name ORDER BY updated_at DESC) AS name FROM locations GROUP BY location_id),
top AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY value DESC, day, location_id) <= 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       names.name AS location, CAST(value AS INTEGER) AS value
FROM top LEFT JOIN names USING (location_id)
"""

MONTHLY_TOP_DAYS_SQL = f"""
WITH v AS ({VALID_READINGS_SQL}),
days AS (SELECT year, month, day, max(value) AS value FROM v GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       CAST(value AS INTEGER) AS value
FROM days
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY value DESC, day) <= 2
"""

READING_DATE_PARTS_SQL = r"""
WITH parts AS (
  SELECT reading_date,
         try_cast(nullif(regexp_extract(trim(reading_date), '^([0-9]+)-([0-9]+)-([0-9]+)([ T].*)?$', 1), '') AS INTEGER) AS y,
         try_cast(nullif(regexp_extract(trim(reading_date), '^([0-9]+)-([0-9]+)-([0-9]+)([ T].*)?$', 2), '') AS INTEGER) AS m,
         try_cast(nullif(regexp_extract(trim(reading_date), '^([0-9]+)-([0-9]+)-([0-9]+)([ T].*)?$', 3), '') AS INTEGER) AS d
  FROM readings
)
SELECT reading_date, y AS year, m AS month, d AS day FROM parts
WHERE try(make_date(y, m, d)) IS NOT NULL
"""

READINGS_SORTED_EXPORT_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       location_id, CAST(value AS INTEGER) AS temperature
FROM ({VALID_READINGS_SQL})
"""

READINGS_FORMAT_CONVERSION_SQL = "SELECT reading_date, location_id, temperature FROM readings"

DISTINCT_READINGS_SQL = "SELECT DISTINCT reading_date, location_id, temperature FROM readings"

PARTITION_LOOKUP_SQL = """
WITH n AS (SELECT location_id, arg_max_null(name, updated_at) AS location FROM locations GROUP BY location_id)
SELECT reading_date, r.location_id, temperature, location FROM readings r LEFT JOIN n USING (location_id)
"""
