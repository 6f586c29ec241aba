"""Time-of-day profiles on hand-computed cases."""

from __future__ import annotations

import pytest

from tidewater.operators import profiles

ROWS = [("p", 0, 2), ("p", 11, 4), ("p", 12, 6), ("p", 23, 12), ("q", 3, 5), ("r", 1, 0), ("r", 13, 4)]


@pytest.fixture()
def slotted(spark):
    df = spark.createDataFrame(ROWS, "key string, hour int, views bigint")
    return df.withColumn("slot", profiles.hour_slot("hour", 2))


def test_two_slot_profiles(slotted):
    got = {r.key: r.features for r in profiles.bucket_profile(slotted, ["key"], "slot", "views", 2).collect()}
    assert got == {"p": [3.0, 9.0], "q": [5.0, 0.0], "r": [0.0, 4.0]}


def test_complete_and_normalized(slotted):
    prof = profiles.bucket_profile(slotted, ["key"], "slot", "views", 2)
    complete = profiles.complete_profiles(prof)
    assert [r.key for r in complete.collect()] == ["p"]
    assert profiles.normalize_profiles(complete).first().features == [0.25, 0.75]


def test_normalized_profile_is_scale_free(spark):
    a = spark.createDataFrame([("k", [1.0, 3.0, 4.0])], "key string, features array<double>")
    b = spark.createDataFrame([("k", [10.0, 30.0, 40.0])], "key string, features array<double>")
    assert profiles.normalize_profiles(a).first().features == pytest.approx(profiles.normalize_profiles(b).first().features)


def test_slots_must_divide_the_day():
    with pytest.raises(ValueError):
        profiles.hour_slot("hour", 5)
