"""A task that prepares model calls buffers its partition of prompts only once."""

from shelfscout.inference.batch import batch_inference
from shelfscout.inference.dry_run import DRY_RUN_SCORER
from shelfscout.session import SHUFFLE_PARTITIONS_KEY, session_settings
from tests.support.work import measured


def test_prompts_are_not_buffered_twice_for_deduplication_and_sort(
    spark, warehouse, tmp_path
):
    count, length = 5_000, 20_000
    prompts = spark.range(count + 100).selectExpr(
        "id",
        "'Be brief.' AS system_text",
        f"rpad(string(id % {count}), {length}, '?') AS prompt",
    )
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "1"}), measured(
        spark, tmp_path
    ) as metrics:
        results = batch_inference(warehouse, prompts, DRY_RUN_SCORER)
    assert results.count() == count + 100
    assert warehouse.table("model_answers").count() == count
    assert metrics["task_memory"] < 1.6 * count * length
