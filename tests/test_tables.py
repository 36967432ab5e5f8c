"""Written tables."""

from pyspark.sql import functions as F

from ratingfx.session import write_table


def test_tables_in_parts_are_written_without_sorting(spark, scratch):
    rows = spark.range(1000).withColumn("part", F.when(F.col("id") % 10 == 0, "few").otherwise("many"))
    table = write_table(rows, f"{scratch}/table", ["part"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert table.groupBy("part").count().orderBy("part").collect() == [("few", 100), ("many", 900)]
