import numpy as np
import pytest

from glint.llm.array_sums import sum_over_tasks


@pytest.mark.parametrize("size", [1, 1024, 5000])
def test_sums_equal_one_count_over_all_rows(spark, size):
    numbers = np.random.default_rng(3).integers(0, size, 4000) ** 2 % size
    table = spark.createDataFrame([(int(x),) for x in numbers], "x long").repartition(7)

    def count(batches):
        return sum((np.bincount(b["x"].to_numpy(), minlength=size) for b in batches), np.zeros(size, np.int64))

    times = np.bincount(numbers, minlength=size)
    assert (sum_over_tasks(table, count, size) == times).all()
    assert (sum_over_tasks(table, lambda b: 200 * count(b), size, np.uint16) == np.minimum(200 * times, 65535)).all()
    assert (sum_over_tasks(table.limit(0), count, size) == 0).all()
