import numpy as np

from telemetry_frames.llm.keyset import key_set


def test_members_are_always_known_and_others_seldom(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 40_000)
    found = key_set(spark.createDataFrame([(int(x),) for x in keys[:20_000]], "key long"), bits=22)
    assert found.may_have(keys[:20_000]).all()
    assert found.may_have(keys[20_000:]).mean() < 0.01


def test_an_empty_set_has_no_members(spark):
    assert not key_set(spark.createDataFrame([], "key long"), bits=16).may_have(np.arange(-5, 5)).any()
