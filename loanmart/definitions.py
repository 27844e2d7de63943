"""Business definitions and job argument helpers shared across the library."""

import re
from dataclasses import dataclass
from datetime import date

# Standard policy: a loan is bad at 30 days past due, is labelled at 6 months on book and
# reaches its final outcome at installment 10. Loans originated before the cutoff have matured.
BAD_DPD = 30
LABEL_MOB = 6
FINAL_INSTALLMENT = 10
COHORT_CUTOFF = date(2024, 1, 1)

# Default reporting window.
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)

# The arrears stage is the number of missed installments, starting at 0 and capped at WORST_STAGE.
WORST_STAGE = 3
EXITED_STAGE = -1

DATE_ARG_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


@dataclass(frozen=True, order=True)
class LabelDefinition:
    """A loan is in default if it is at least `dpd` days past due at `mob` months on book."""

    dpd: int = BAD_DPD
    mob: int = LABEL_MOB

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"


STANDARD_LABEL = LabelDefinition()


def parse_day(value: str | date) -> date:
    """Parse a job's date argument, raising ValueError unless the entire value is a valid date."""
    text = str(value)
    if not re.fullmatch(DATE_ARG_PATTERN, text):
        raise ValueError(f"expected a day as YYYY-MM-DD, got {value!r}")
    return date(*map(int, text.split("-")))


def month_starts(start: str | date, end: str | date) -> list[date]:
    """List the first day of every month from `start`'s month through `end`."""
    start_month, end_month = (
        day.year * 12 + day.month - 1 for day in (parse_day(start), parse_day(end))
    )
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(start_month, end_month + 1)
    ]
