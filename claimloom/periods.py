"""Date boundaries for a reporting run."""

from dataclasses import dataclass
from datetime import date

STORED_RUN_DATE = date(2019, 12, 16)


@dataclass(frozen=True)
class ReportingDates:
    """The date range covered by each source system, and the as-at date for reporting claims.

    Attributes:
        legacy_start: earliest run date for a report of open legacy claims.
        legacy_end: exclusive cutoff for finalised legacy claims and processed legacy payments.
        cutover: first date on which payments from the current system are included.
        end: last day of the period; later decisions are rolled back and later payments are excluded.
        run: extract date of the current system's exports, unless their footers provide it.
    """

    legacy_start: date = date(2014, 1, 1)
    legacy_end: date = date(2019, 6, 7)
    cutover: date = date(2019, 6, 8)
    end: date = date(2019, 11, 13)
    run: date | None = None

    @property
    def run_date(self) -> date:
        """The configured run date, defaulting to that of the stored extracts."""
        return self.run or STORED_RUN_DATE


DEFAULT_DATES = ReportingDates()

# The external payment system's extract stops at the end of the third quarter.
EXTERNAL_DATES = ReportingDates(end=date(2019, 9, 30))

# No claim was incurred or notified before this date; earlier dates are placeholders or data entry errors.
EARLIEST_PLAUSIBLE_DATE = date(1990, 1, 1)
