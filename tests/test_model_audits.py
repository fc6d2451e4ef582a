import datetime as dt
import os
import random
import shutil
from carelake.operators.metrics import feature_drift, group_performance
from carelake.plans import readmission_model


def test_groups_are_judged_on_their_own_stays(spark):
    draw = random.Random(5)
    stays = [(draw.choice(["train", "test"]), draw.choice(["a", "b", None]), draw.choice(["x", None]), draw.random(), draw.randrange(2), draw.randrange(2)) for _ in range(60)]
    stays.append(("test", "only", "x", 0.5, 1, 0))
    rows = group_performance(spark.createDataFrame(stays, "split string, one string, two string, readmission_risk_score double, predicted_readmission int, actual_readmission int"), ["one", "two"])
    got = {(r.attribute, r.group_value, r.split): r for r in rows.collect()}
    assert len(got) == len({(s[0], s[1]) for s in stays}) + len({(s[0], s[2]) for s in stays})
    for (attribute, value, split), r in got.items():
        own = [s for s in stays if s[0] == split and s[1 if attribute == "one" else 2] == value]
        shares = [[s[4] for s in own if s[5] == actual] for actual in (1, 0)]
        assert (r.stays, r.readmissions) == (len(own), len(shares[0])) and abs(r.mean_score - sum(s[3] for s in own) / len(own)) < 1e-12
        assert [r.sensitivity, r.false_alarm_rate] == [sum(s) / len(s) if s else None for s in shares]


def test_drift_equals_the_distance_at_every_value(spark):
    draw = random.Random(6)
    stays = [(dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(500)), float(draw.randrange(5)), draw.random() * 1000) for _ in range(200)]
    stays = [s for s in stays if not dt.date(2024, 7, 1) <= s[0] < dt.date(2024, 10, 1)]  # a quarter without stays
    def drift(rows):
        return {(r.feature, r.quarter): r for r in feature_drift(spark.createDataFrame(rows, "day date, few double, many double"), ["few", "many"], "day").collect()}
    got = drift([*stays, (None, 1.0, 1.0)])
    starts = sorted({dt.date(s[0].year, (s[0].month - 1) // 3 * 3 + 1, 1) for s in stays})
    assert len(got) == 2 * (len(starts) - 1)
    for start, end in zip(starts[1:], [*starts[2:], dt.date.max], strict=True):
        for i, feature in enumerate(["few", "many"], 1):
            own, earlier = [s[i] for s in stays if start <= s[0] < end], [s[i] for s in stays if s[0] < start]
            r = got[feature, f"{start.year}Q{(start.month + 2) // 3}"]
            shift = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in earlier) / len(earlier)) for x in own + earlier)
            assert r.stays == len(own) and abs(r.shift - shift) < 1e-12
            assert abs(r.quarter_mean - sum(own) / len(own)) < 1e-9 and abs(r.earlier_mean - sum(earlier) / len(earlier)) < 1e-9
    first = drift([s for s in stays if s[0] < starts[2]])
    assert {k: r.shift for k, r in first.items()} == {k: got[k].shift for k in first} and first
    assert drift([(dt.date(2024, 1, 1), 1.0, 1.0)]) == {}


def test_a_model_belongs_to_its_input_files(spark, sf0001, scratch):
    for name in ("encounters", "patients", "conditions", "vitals", "claims", "medications"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), scratch)
    path = readmission_model._model_path(spark, scratch)
    assert readmission_model._model_path(spark, scratch) == path
    os.utime(os.path.join(scratch, "claims.parquet"), (1, 1))
    assert readmission_model._model_path(spark, scratch) != path
