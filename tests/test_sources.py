"""File and catalog sources and sinks, as round trips through fresh folders."""

from pyspark.sql import functions as F

from tessera.sources import catalog, files


def test_lines_and_kv_text_round_trip(spark, tmp_path):
    # made-up words, one holding a tab and a carriage return
    df = spark.createDataFrame([("plain", 3), ("tab\there", 1), ("cr\rinside", 2)], "word string, n long")
    files.write_kv_text(df, str(tmp_path / "kv"), "word", "n")
    back = files.read_kv_text(spark, str(tmp_path / "kv"), "word", "n")
    assert sorted((r.word, int(r.n)) for r in back.collect()) == sorted((r.word, r.n) for r in df.collect())
    assert files.read_lines(spark, str(tmp_path / "kv")).count() == 3


def test_delimited_json_and_conversion(spark, tmp_path):
    (tmp_path / "people.txt").write_text("Ilvar 41\nTessom 7\n")
    people = files.read_delimited(spark, str(tmp_path / "people.txt"), " ", "name string, age int")
    assert sorted(tuple(r) for r in people.collect()) == [("Ilvar", 41), ("Tessom", 7)]
    (tmp_path / "people.json").write_text('{"name":"a","age":18}\n{"name":"b"}\n')
    js = files.read_json(spark, str(tmp_path / "people.json"))
    assert js.columns == ["age", "name"] and dict(js.dtypes)["age"] == "bigint"
    assert sorted((r.name, r.age) for r in js.collect()) == [("a", 18), ("b", None)]
    files.convert_format(spark, str(tmp_path / "people.json"), "json", str(tmp_path / "orc"), "orc")
    assert spark.read.orc(str(tmp_path / "orc")).count() == 2
    files.convert_format(spark, str(tmp_path / "people.json"), "json", str(tmp_path / "txt"), "text", sep=",")
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "txt")).collect()) == [",b", "18,a"]


def test_parquet_append_doubles_and_compaction(spark, tmp_path):
    df = spark.range(10).repartition(4)
    files.write_parquet(df, str(tmp_path / "p"))
    files.write_parquet(df, str(tmp_path / "p"))
    assert files.read_parquet(spark, str(tmp_path / "p")).count() == 20
    compacted = files.compact_partitions(df, 2)
    assert compacted.rdd.getNumPartitions() == 2
    assert {r.partition_id for r in compacted.collect()} <= {0, 1}


def test_labeled_csv(spark, tmp_path):
    (tmp_path / "d.csv").write_text("1.0,2.0,0\n3.5,4.0,1\n,1.0,0\nNaN,1.0,1\nword,2.0,1\n")
    got = sorted((list(r.features), r.label) for r in files.read_labeled_csv(spark, str(tmp_path / "d.csv"), 3).collect())
    assert got == [([1.0, 2.0], 0.0), ([3.5, 4.0], 1.0)]


def test_sql_over_views_and_catalog(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    b = spark.createDataFrame([(1, 90)], "id int, score int")
    got = catalog.sql_over_views(spark, "SELECT name, score FROM users JOIN scores USING (id)", users=a, scores=b)
    assert [tuple(r) for r in got.collect()] == [("x", 90)]
    assert catalog.list_catalog(spark, "functions").where(F.col("function") == "abs").count() >= 1
    assert catalog.list_catalog(spark, "databases").count() >= 1
    lines = [r.line for r in catalog.preview_table(spark, "users", "id", "name", 5).collect()]
    assert sorted(lines) == ["1-x", "2-y"]
