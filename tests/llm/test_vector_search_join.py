"""The copies of the queries that meet each block of the index never pass through Spark's driver."""

from pyspark.sql import functions as F

from shoplytics.llm.vector_search import top_k


def test_queries_are_not_broadcast(spark):
    vectors = spark.range(200).select("id", F.array(F.col("id"), F.col("id") % 7).alias("vector"))
    found = top_k(vectors, F.col("id") % 50 == 0)
    rows = found.collect()
    assert len(rows) == 20 and {r.vec_id for r in rows if r.query_id == 0} == {1, 2, 3, 4, 5}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
