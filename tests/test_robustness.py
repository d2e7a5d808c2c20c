import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import messages, sale
from tillflow.operators import decode as D
from tillflow.operators.joins import join_small
from tillflow.sources.messages import read_message_stream
from tillflow.streaming.results import VersionedResult, merge_top_k


def test_a_repeated_unknown_field_does_not_cost_the_sale(spark):
    value = '{"x": 1, "x": 2, ' + sale()[1:]
    assert D.rejects(D.decode_sale_lines(messages(spark, [value]))).count() == 0


def test_a_message_folder_given_as_uri_is_streamed_whole(spark, workdir):
    messages(spark, [sale()] * 22).repartition(3).write.parquet(f"{workdir}/sales.parquet")
    stream = read_message_stream(spark, f"file://{workdir}/sales.parquet")
    query = stream.writeStream.format("memory").queryName("uri_folder").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("uri_folder").count() == 22


def test_top_rows_survive_batches_and_a_failed_read_fails_the_batch(spark, workdir):
    result = VersionedResult(spark, f"{workdir}/top", spark.range(0).schema)
    keep = merge_top_k(result, [F.desc("id")], 3)
    keep(spark.range(0, 10).toDF("id"), 0)
    keep(spark.range(5, 9).toDF("id"), 1)
    assert sorted(r["id"] for r in result.latest().collect()) == [8, 8, 9]
    with pytest.raises(AnalysisException):
        keep(spark.range(0, 3).toDF("other").withColumn("id", F.col("other")), 2)


def test_a_large_small_side_joins_without_a_hint(spark):
    big, small = spark.range(1000).toDF("k"), spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    assert join_small(big, small, ["k"]).count() == 500
