from pyspark.sql import functions as F

from pitstop.plans.components import connected_components
from pitstop.sources.tables import stream_table


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    found = connected_components(chain).collect()
    assert len(found) == 399 and {r["component"] for r in found} == {0}


def test_loops_nulls_and_no_edges(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (5, 4), (4, 5)], "u long, v long")
    assert [tuple(r) for r in connected_components(edges).collect()] == [(5, 4)]
    assert connected_components(edges.limit(0)).count() == 0


def test_stream_reads_a_folder_named_like_a_file(spark, tables, scratch):
    folder = f"{scratch}/api_log.parquet"
    log = spark.read.parquet(f"{tables('sf0.001')}/api_log.parquet")
    log.repartition(3).write.parquet(folder)
    query = stream_table(spark, folder, "api_log").writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == log.count()
