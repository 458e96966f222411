import numpy as np

from tessera.plans import activity


def test_signals_are_described_before_they_are_shuffled(spark):
    rng = np.random.default_rng(3)
    signals = rng.normal(2, 3, (3, len(activity.CHANNELS), activity.STEPS))
    rows = [(s, c, signals[s, i].tolist(), 1 + s) for s in range(3) for i, c in enumerate(activity.CHANNELS)]
    rows[-1] = (*rows[-1][:2], [None, *rows[-1][2][1:]], rows[-1][3])  # the last sample lacks a reading
    found = activity.usable_samples(spark.createDataFrame(rows + rows[:2], "sample_id bigint, channel string, signal array<double>, activity int"))
    by_id = {r["sample_id"]: r for r in found.collect()}
    assert sorted(by_id) == [0, 1] and by_id[1]["label"] == 1
    for s in by_id:
        for i, c in enumerate(activity.CHANNELS):
            x = signals[s, i]
            expected = [x.mean(), np.log(x.std() + 1e-6), np.log(np.abs(np.diff(x)).mean() + 1e-6)]
            assert np.allclose(by_id[s]["channels"][c], expected)
