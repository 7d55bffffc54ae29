"""What a task reads stays limited, however large the input is."""

from pyspark.sql import functions as F

from roadledger.session import configure


def test_more_input_means_more_tasks(spark, tmp_path):
    # Spark shares small inputs among all cores; asking for one partition shows how much it would give a task of a large one.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    try:
        configure(spark)
        texts = spark.range(0, 600_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
        texts.write.parquet(f"{tmp_path}/texts")
        stored = spark.read.parquet(f"{tmp_path}/texts")
        assert sum(f.stat().st_size for f in (tmp_path / "texts").glob("*.parquet")) > 40_000_000
        assert stored.rdd.getNumPartitions() >= 3
        grouped = stored.groupBy("id").agg(F.max("text").alias("text")).select(F.spark_partition_id().alias("task"), F.length("text").alias("length"))
        assert len(grouped.groupBy("task").agg(F.sum("length")).collect()) >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
