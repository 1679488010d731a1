from pyspark.sql import functions as F

from tessera.plans import readings as R
from tests.compare import assert_same, duck


def test_monthly_top_readings_matches_sql(spark, data_dir, out_dir):
    df = R.monthly_top_readings(spark, data_dir, out_dir)
    assert_same(df, duck(data_dir), R.MONTHLY_TOP_READINGS_SQL)
    lines = spark.read.text(f"{out_dir}/text").collect()
    assert len(lines) == df.count()
    assert all("@" in r.value and "\t" in r.value for r in lines)


def test_monthly_top_days_matches_sql(spark, data_dir):
    assert_same(R.monthly_top_days(spark, data_dir), duck(data_dir), R.MONTHLY_TOP_DAYS_SQL)


def test_reading_date_parts_matches_sql(spark, data_dir):
    assert_same(R.reading_date_parts(spark, data_dir), duck(data_dir), R.READING_DATE_PARTS_SQL)


def test_sorted_export(spark, data_dir, out_dir):
    df = R.readings_sorted_export(spark, data_dir, out_dir)
    assert_same(df, duck(data_dir), R.READINGS_SORTED_EXPORT_SQL)
    # every written file is ordered by month, then temperature descending
    files = spark.read.parquet(f"{out_dir}/by_year").withColumn("f", F.input_file_name())
    for f in [r.f for r in files.select("f").distinct().collect()]:
        rows = [(r.month, -r.temperature) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows)


def test_format_conversion_and_distinct(spark, data_dir, out_dir):
    con = duck(data_dir)
    assert_same(R.readings_format_conversion(spark, data_dir, out_dir), con, R.READINGS_FORMAT_CONVERSION_SQL)
    assert spark.read.orc(f"{out_dir}/orc").count() == con.execute("select count(*) from readings").fetchall()[0][0]
    assert_same(R.distinct_readings(spark, data_dir), con, R.DISTINCT_READINGS_SQL)


def test_date_rules_on_built_rows(spark):
    # made-up readings covering the date and number rules
    rows = [("2019-2-30", "1", "5"), ("2019/6/1", "1", "5"), ("", "1", "5"), ("2019-13-1", "1", "5"),
            ("2019-6-1 10:00:00", "1", "7"), (" 2021-7-9", "2", " 3 "), ("2019-06-01T00", "3", "x"),
            ("2020-2-29", None, "-4"), ("2019-6-1x", "1", "5")]
    df = spark.createDataFrame(rows, "reading_date string, location_id string, temperature string")
    got = sorted(tuple(r) for r in R.valid_readings(df).collect())
    assert got == [(2019, 6, 1, "1", 7), (2020, 2, 29, None, -4), (2021, 7, 9, "2", 3)]


def test_partition_lookup_matches_sql(spark, data_dir):
    assert_same(R.partition_lookup_enrich(spark, data_dir), duck(data_dir), R.PARTITION_LOOKUP_SQL)
