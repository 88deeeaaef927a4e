"""Test partitioning rows into feature-space cells."""

from __future__ import annotations

from pyspark.sql.functions import broadcast

from wardcast.operators.cells import partition_space


def test_join_on_cell_evaluates_python_udf_once(spark, capsys):
    df = spark.range(200).selectExpr("id AS row_id", "array(double(id)) AS features")
    tree, assigned_df = partition_space(df, 200, 40)
    assigned_df.join(broadcast(spark.range(9).toDF("cell")), "cell").explain()
    assert len(tree.cell) > 1 and capsys.readouterr().out.count("ArrowEvalPython") == 1
