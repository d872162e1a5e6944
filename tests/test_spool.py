import time

import corpus_pipeline
from snapfold.sources.spool import Spool


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffled_rows_leave_the_disk_once_a_table_is_stored(spark):
    before = shuffle_files(spark)
    stored = Spool(spark).write(spark.range(10_000).repartition(4, "id"))
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert stored.count() == 10_000


def test_tokens_are_made_and_read_back_by_one_python_process_at_a_time(spark):
    docs = spark.createDataFrame([(1, "en", "web", "Ten pins, 10 pins."), (2, "en", "web", None)], "doc_id long, lang string, source string, text string")
    tokens = corpus_pipeline.as_tokens(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.text for r in tokens.collect()} == {1: "Ten pins, 10 pins.", 2: ""}
