"""Reading the training CSV and creating result tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import os

from talkback import schemas
from talkback.sinks.tables import ensure_result_table, read_result_table, write_documents
from talkback.sources.training import read_training_csv


def test_training_csv_binds_by_position_and_nulls_bad_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "posts.csv")
    # Made-up posts: a doubled quote, a bad label, a short row and a multi-line text.
    with open(path, "w", encoding="utf-8") as f:
        f.write("idx,a,b,c,d,e,f,g,text\n")
        f.write('1,0,1,0,0,0,0,0,"ha detto ""si"", ok"\n')
        f.write("2,0,x,0,0,0,0,0,etichetta strana\n")
        f.write("3,0,1\n")
        f.write('4,0,0,1,0,0,0,0,"riga uno\nriga due"\n')
    rows = {r.id: r for r in read_training_csv(spark, path).collect()}
    assert rows["1"].comment == 'ha detto "si", ok' and rows["1"].positive == 1
    assert rows["2"].positive is None and rows["2"].comment == "etichetta strana"
    assert rows["3"].positive == 1 and rows["3"].comment is None
    assert rows["4"].comment == "riga uno\nriga due" and rows["4"].negative == 1


def test_result_table_is_created_once_and_batches_replace(spark, scratch_dir):
    path = os.path.join(scratch_dir, "results")
    assert ensure_result_table(spark, path, schemas.RESULT_ROW) is True
    assert ensure_result_table(spark, path, schemas.RESULT_ROW) is False
    assert read_result_table(spark, path, schemas.RESULT_ROW).count() == 0
    row = (0, 1, "a", "2026-03-01T12:00:00", "t", "c", 1.0, 1, 0, 100.0, 0.0)
    cols = [f.name for f in schemas.RESULT_ROW.fields if f.name != "batch_id"]
    df = spark.createDataFrame([row], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RESULT_ROW.fields if f.name != "batch_id"))
    write_documents(df.select(*cols), 3, path)
    write_documents(df.select(*cols), 3, path)
    write_documents(df.select(*cols), 4, path)
    got = read_result_table(spark, path, schemas.RESULT_ROW).groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in got} == {3: 1, 4: 1}


def test_named_result_table_shows_written_batches(spark, scratch_dir):
    from talkback.sinks.tables import ensure_result_table, write_documents

    path = scratch_dir + "/named"
    rows = spark.createDataFrame([("a", 1)], "videoId STRING, n INT")
    schema = rows.withColumn("batch_id", F.lit(1)).schema
    ensure_result_table(spark, path, schema, name="named_results")
    try:
        write_documents(rows, 3, path, name="named_results")
        assert [tuple(r) for r in spark.table("named_results").collect()] == [("a", 1, 3)]
    finally:
        spark.sql("DROP TABLE named_results")
