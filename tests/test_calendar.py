from datetime import date

import pytest

from loanmart.definitions import month_starts, parse_day
from tests.building import month

RANGES = {
    ("2023-01-01", "2024-12-01"): [month(offset) for offset in range(24)],
    ("2023-11-15", "2024-1-1"): [month(10), month(11), month(12)],
    ("2023-03-15", "2023-03-10"): [month(2)],
    ("2023-03-15", "2023-01-01"): [],
}
MALFORMED_DATES = [
    "2023-02-30",
    "1/3/24",
    "20240501",
    "2024-05",
    " 2024-05-01",
    "2024-05-01\n",
    "",
    None,
]
MALFORMED_DATES += ["2024-05-01 00:00:00", "0000-01-01", "٢٠٢٤-05-01"]


@pytest.mark.parametrize("limits", RANGES)
def test_month_starts(limits):
    assert month_starts(*limits) == RANGES[limits]


@pytest.mark.parametrize("text", MALFORMED_DATES)
def test_parse_day_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_parse_day_accepts_unpadded_strings_and_date_objects():
    assert parse_day("2023-1-1") == parse_day(date(2023, 1, 1)) == month(0)
