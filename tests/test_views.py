"""SQL views over a folder of tables."""


def test_views_make_tables_queryable(spark, tmp_path):
    from salesmart.sources.tables import register_views, write_table

    folder = str(tmp_path)
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "store_id long, store_name string"), folder, "dim_store")
    register_views(spark, folder, ["dim_store"])
    assert spark.sql("SELECT max(store_id) AS m FROM dim_store").first().m == 2
