import datetime as dt
import random
from collections import Counter

import pytest

from carelake.operators.forecast import encounter_forecast
from carelake.plans.layers import Layers


@pytest.mark.parametrize(("days", "end"), [(900, dt.date(2026, 3, 31)), (900, dt.date(2026, 3, 30)), (200, dt.date(2026, 1, 31)), (40, dt.date(2026, 1, 31))])
def test_equals_the_rule_in_words(spark, days, end):
    draw = random.Random(days)
    visits = [(draw.choice("AB"), draw.choice(["ED", None]), end - dt.timedelta(draw.randrange(days))) for _ in range(700)]
    visits += [("A", "ED", end), ("A", "ED", end - dt.timedelta(days)), ("new", "ED", end.replace(day=2)), ("undated", "ED", None)]
    got = {(r.facility_id, r.encounter_type, r.month): r for r in encounter_forecast(spark.createDataFrame(visits, "facility_id string, encounter_type string, encounter_date date")).collect()}
    number = lambda d: d.year * 12 + d.month - 1
    last, first = number(end + dt.timedelta(1)) - 1, number(end - dt.timedelta(days))
    count = Counter((f, t, number(d)) for f, t, d in visits if d and number(d) <= last)
    total = Counter()
    for (_, _, m), n in count.items():
        total[m] += n
    series = {(f, t) for f, t, _ in count}
    assert len(got) == 6 * len(series)
    for f, t in series:
        for month in range(last - 2, last + 4):
            r, known = got[f, t, f"{month // 12}-{month % 12 + 1:02d}"], last - 3 if month <= last else last
            months = known - first + 1
            recent = [count[f, t, m] for m in range(max(first, known - 11), known + 1)]
            years = [m for m in range(known - months // 12 * 12 + 1, known + 1)]
            season = 12 * sum(total[m] for m in years if (month - m) % 12 == 0) / sum(total[m] for m in years) if years else 1
            assert (r.is_backtest, r.actual) == ((True, count[f, t, month]) if month <= last else (False, None))
            assert abs(r.forecast - (sum(recent) / len(recent) * season if recent else 0)) < 1e-9


def test_beats_the_same_month_a_year_before(spark, sf001):
    encounters = Layers(spark, sf001).encounters
    visits = Counter((r.facility_id, r.encounter_type, f"{r.encounter_date:%Y-%m}") for r in encounters.collect() if r.encounter_date)
    tested = [r for r in encounter_forecast(encounters).collect() if r.is_backtest]
    year_before = lambda r: visits[r.facility_id, r.encounter_type, f"{int(r.month[:4]) - 1}{r.month[4:]}"]
    assert tested and sum((r.forecast - r.actual) ** 2 for r in tested) < sum((year_before(r) - r.actual) ** 2 for r in tested)
