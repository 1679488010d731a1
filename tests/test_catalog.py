from tessera.plans import catalog as K
from tests.compare import assert_same, duck


def test_catalog_load_and_append(spark, data_dir, out_dir):
    con = duck(data_dir)
    assert_same(K.catalog_table_load(spark, data_dir), con, K.CATALOG_SQL["catalog_table_load"])
    assert_same(K.parquet_append_snapshot(spark, data_dir, out_dir), con, K.CATALOG_SQL["parquet_append_snapshot"])


def test_field_maps_round_trip(spark, data_dir):
    assert_same(K.member_field_maps(spark, data_dir), duck(data_dir), K.CATALOG_SQL["member_field_maps"])


def test_preview_and_listing(spark, data_dir):
    lines = [r.line for r in K.preview_table(spark, data_dir).collect()]
    assert len(lines) == 5 and len(set(lines)) == 5
    members = {f"{r.member_id}-{r.name or ''}" for r in spark.read.parquet(f"{data_dir}/members.parquet").collect()}
    assert set(lines) <= members
    listing = K.catalog_listing(spark, data_dir)
    assert {"member_id", "name", "age"} <= {r.column for r in listing.where("table = 'members'").collect()}
