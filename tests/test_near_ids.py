"""Which stored records a micro-batch is compared with. Ids here are made up for the tests."""

from keytide.streaming.changes import ID_BLOCKS, near_ids


def test_ids_between_far_ranges_are_left_out(spark):
    far = 1000 * ID_BLOCKS
    batch = spark.createDataFrame([(5,), (far,)], "event_seq long")
    stored = spark.createDataFrame([(5,), (far // 2,), (far,), (far + 1,), (None,)], "event_seq long")
    assert sorted(r[0] for r in near_ids(batch)(stored).collect()) == [5, far]
