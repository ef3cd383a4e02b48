"""Physical plans: no Python UDFs, no cartesian products, JSON schemas pruned to the fields used."""

import re

import pytest

from conveyor import jobs
from conveyor.operators.conform import StagingRangeError
from conveyor.plans import full_job


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _from_json_widths(plan: str) -> list[int]:
    return [len(re.findall(r"StructField\(", m)) for m in re.findall(r"from_json\((.*?)\(mode,", plan)]


def test_enrich_plan_shape(spark, data_dir):
    plan = _plan(jobs.enrich_backfill(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan
    assert set(_from_json_widths(plan)) == {len(full_job.KEPT_FIELDS) + 1}  # and the mark of payloads with an error


def test_single_field_queries_parse_one_field(spark, data_dir):
    plan = _plan(jobs.shifted_event_time(spark, str(data_dir / "sf0.001")))
    assert set(_from_json_widths(plan)) == {1 + 1}  # and the mark of payloads with an error


def test_a_hot_product_is_split_over_tasks(spark, data_dir):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    folder = str(data_dir / "sf0.01")
    whole = sorted(jobs.message_volumes(spark, folder).collect())
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        df = jobs.message_volumes(spark, folder)
        split = sorted(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert "SortMergeJoin(skew=true)" in plan and "CartesianProduct" not in plan
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 2  # the topic and the dimension, once each
    assert split == whole


def test_strict_mode_names_the_offending_column(spark):
    # A message made up for this test, with a negative product id.
    payload = b'{"shk_id":1,"nm_id":-5,"dt":"2024-01-01T00:00:00Z"}'
    raw = spark.createDataFrame([(0, 1, payload)], "partition int, offset long, value binary")
    dimension = spark.createDataFrame([], "nm_id long, vol long, version int, loaded_at timestamp")
    with pytest.raises(StagingRangeError, match="nm_id"):
        full_job.enrich(raw, dimension, strict=True)
    assert full_job.enrich(raw, dimension).first()["nm_id"] == 0


def test_volumes_of_a_batch_are_found_without_a_shuffle_of_the_dimension(spark, data_dir):
    dimension = spark.read.parquet(str(data_dir / "sf0.001" / "nm_volume_versions.parquet"))
    staged = spark.range(7_000_000, 7_000_100).withColumnRenamed("id", "nm_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, many = (full_job.volumes_for_keys(dimension, staged, few=x) for x in (True, False))
        assert "SortMergeJoin" not in _plan(few) and "BroadcastHashJoin" in _plan(few)
        assert sorted(few.collect()) == sorted(many.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
