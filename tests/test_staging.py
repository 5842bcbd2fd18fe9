import hashlib
from datetime import date

import pytest
from roadrisk.operators.sheets import current_area_monthly
from tests.frames import make_df, collect_tuples, parse_utc

AS_OF = date(2025, 6, 30)


def load(load_id, loaded_at, **overrides):
    defaults = {
        "dataset": "d",
        "event_month": "May",
        "event_year": "2024",
        "admin2": "Bay",
        "events": "1",
        "fatalities": "0",
    }
    return {
        "load_id": load_id,
        "loaded_at": parse_utc(loaded_at),
        **defaults,
        **overrides,
    }


def test_selects_latest_valid_load_per_dataset(spark, either_join):
    rows = [
        load(9, "2025-01-01"),
        load(2, "2025-02-01"),
        load(3, "2025-02-01", event_month=" Sept"),
        load(5, "2025-01-01", dataset="e"),
    ]
    rows += [load(4, "2025-03-01"), load(4, "2025-03-01", event_year="n/a")]
    current_df, invalid_df = current_area_monthly(
        make_df(spark, "monthly_sheets", rows)
    )
    assert sorted(collect_tuples(current_df, "load_id", "month")) == [(3, 9), (5, 5)]
    assert collect_tuples(invalid_df, "load_id", "reason") == [(4, "bad year: 'n/a'")]
