import pyarrow as pa

from tickerloom.llm.merging import FAN_IN, tree_reduce


def test_tree_reduce_respects_fan_in_limit(spark):
    def merge(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        max_fan_in = max(len(rows), *(row["widest"] for row in rows))
        yield pa.record_batch(
            {"total": [sum(row["total"] for row in rows)], "widest": [max_fan_in]}
        )

    num_tasks = FAN_IN**2 + 5
    partials_df = spark.range(num_tasks).selectExpr(
        "id as total", "0L as widest", "int(id) as task"
    )
    assert tree_reduce(partials_df, num_tasks, merge).collect() == [
        (sum(range(num_tasks)), FAN_IN)
    ]
