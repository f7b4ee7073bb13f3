"""A table that compresses well is read in many small tasks, with the session's own settings left alone."""

from playmart.schemas import DIM_USER
from playmart.session import work_dir
from playmart.sources import tables
from playmart.sources.warehouse import write_table


def test_small_files_are_not_packed_into_one_task(spark):
    folder = work_dir(spark, "small_tasks")
    spark.range(800).repartition(8).write.parquet(f"{folder}/listen_events.parquet")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        rows = tables.listen_events(spark, folder)
        # Eight files and what it costs to open them fit into one task of the usual size.
        assert rows.rdd.getNumPartitions() >= 4
        assert spark.read.parquet(f"{folder}/listen_events.parquet").rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.id for r in rows.collect()) == list(range(800))
    assert spark.conf.get(setting) == before and rows.sparkSession is spark
    assert not [t for t in spark.catalog.listTables("global_temp") if t.name.startswith("rows_")]


def test_stored_tables_are_compressed_well(spark):
    path = work_dir(spark, "compressed")
    write_table(spark.createDataFrame([(1, "A", "B", "F", "free")], DIM_USER.schema), DIM_USER, path)
    assert all(".zstd." in name for name in spark.read.parquet(path).inputFiles())
