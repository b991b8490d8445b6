"""The table store: versions, keep-when-empty and split writes."""

from strata.plans.food import FoodPipeline
from strata.sources.tables import TableStore, read_source


def test_empty_input_keeps_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite(spark.createDataFrame([(1,)], "a int"), "bronze.t")
    assert not store.overwrite_if_nonempty(spark.createDataFrame([], "a int"), "bronze.t")
    assert store.read("bronze.t").count() == 1


def test_overwrite_may_read_its_own_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite(spark.createDataFrame([(1,), (2,)], "a int"), "silver.t")
    store.overwrite(store.read("silver.t").where("a > 1"), "silver.t")
    assert [r.a for r in store.read("silver.t").collect()] == [2]


def test_split_write_replaces_only_present_values(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    names = {"x": "raw.x", "y": "raw.y"}
    store.overwrite_split(spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int"), "k",
                          names)
    store.overwrite_split(spark.createDataFrame([("x", 3)], "k string, v int"), "k", names)
    assert [r.v for r in store.read("raw.x").collect()] == [3]
    assert [r.v for r in store.read("raw.y").collect()] == [2]


def test_batch_refresh_rerun_gives_the_same_counts(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    messages = read_source(spark, small, "food_messages")
    first = sorted(map(tuple, FoodPipeline(spark, messages, store).refresh().collect()))
    second = sorted(map(tuple, FoodPipeline(spark, messages, store).refresh().collect()))
    assert first == second and len(first) == 15


def test_failed_write_leaves_the_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.overwrite(spark.createDataFrame([(1,)], "a int"), "silver.t")
    # A folder with no commit marker, as a write that died midway leaves it.
    spark.createDataFrame([(9,)], "a int").write.parquet(store.location("silver.t") + "/v000002")
    import os
    os.remove(os.path.join(store.location("silver.t"), "v000002", "_SUCCESS"))
    assert [r.a for r in store.read("silver.t").collect()] == [1]
    store.overwrite(spark.createDataFrame([(2,)], "a int"), "silver.t")
    assert [r.a for r in store.read("silver.t").collect()] == [2]
