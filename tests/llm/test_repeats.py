import numpy as np
import pyarrow as pa
import pytest

from yardstar.llm.common import mix64
from yardstar.llm.repeats import seen_hashes


def _numbers():
    """Made here, so that tasks get its code: each row is a document with one hash."""
    def hashes_of(batch):
        for value in mix64(batch.column("id").to_numpy().astype(np.uint64) + np.uint64(1)):
            yield np.array([value])

    return hashes_of


def _passing(spark, seen, low, high):
    hashes_of = _numbers()

    def count(batches):
        for batch in batches:
            hashes = np.array([h[0] for h in hashes_of(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array([int(seen.contains(hashes).sum())])], ["n"])

    return spark.range(low, high).mapInArrow(count, "n long").groupBy().sum("n").first()[0]


@pytest.mark.parametrize("rows", [30_000, 3_000_000])
def test_share_of_single_hashes_that_pass_stays_small_as_input_grows(spark, rows):
    repeated = rows // 10
    ids = spark.range(rows, numPartitions=5).union(spark.range(repeated))
    seen = seen_hashes(ids, _numbers(), rows, twice=True)
    assert _passing(spark, seen, 0, repeated) == repeated
    assert _passing(spark, seen, repeated, rows) < 0.03 * rows


def test_full_filter_still_holds_every_repeat(spark):
    ids = spark.range(500_000).union(spark.range(1000))
    seen = seen_hashes(ids, _numbers(), 500_000, twice=True, machine_bytes=1)
    assert seen.segments == 1 and _passing(spark, seen, 0, 1000) == 1000


def test_once_seen_hashes_and_empty_input(spark):
    seen = seen_hashes(spark.range(5000), _numbers(), 5000, twice=False)
    assert _passing(spark, seen, 0, 5000) == 5000 and _passing(spark, seen, 5000, 10_000) < 100
    assert _passing(spark, seen_hashes(spark.range(0), _numbers(), 0, twice=True), 0, 100) == 0
