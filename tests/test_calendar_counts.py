"""Test that competitors are counted for every calendar run while matching each product only once."""

from pyspark.sql.functions import expr

from shelfscout.operators.competition import count_competitors_over_time
from tests.support.work import measured


def test_counts_over_long_calendar_without_shuffling_a_row_per_run(spark, tmp_path):
    num_products, num_runs = 300, 200
    products_df = spark.range(num_products).selectExpr(
        "id",
        "IF(id % 2 = 0, 'Steel Mug', 'Wool Scarf') AS title",
        "string(id % 3) AS platform",
        "'Home' AS category",
        "IF(id < 10, NULL, int(id)) AS step",
    )
    calendar = expr(
        f"transform(sequence(0, {num_runs - 1}), step -> named_struct('step', step))"
    )
    with measured(spark, tmp_path) as metrics:
        counts_df = count_competitors_over_time(
            products_df.drop("step"), products_df, calendar=calendar
        )
        actual = counts_df.select("id", "step", "match_count").collect()

    def count_competitors(product_id, step):
        return sum(
            other_id % 3 != product_id % 3
            for other_id in range(product_id % 2, max(10, step + 1), 2)
        )

    expected = [
        (i, step, count_competitors(i, step))
        for i in range(num_products)
        for step in range(num_runs)
    ]
    assert sorted(actual) == expected
    assert metrics["rows_shuffled"] < num_products * num_runs / 10
