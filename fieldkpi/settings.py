"""Business constants and the reporting calendar window.

Every figure here is a default; operators take them as keyword arguments so a
team can run the same job for another brief or another closing month.
"""

from __future__ import annotations

from dataclasses import dataclass

# Indian money units used in every report: one crore and one lakh of rupees.
CRORE = 1e7
LAKH = 1e5

# Gross margin credited per marketing conversion, in rupees.
MARGIN_PER_CONVERSION = 5000

# The five marketing channels, as they are written in dim_campaign.channel.
PRINT = "Print & Conferences"
FIELD_SAMPLES = "Field Samples"
PATIENT_PROGRAMS = "Patient Programs"
KOL = "KOL Engagement"
DIGITAL = "Digital & CME"

# Zones and therapeutic areas where a competitor is known to press on share.
PRESSURED_ZONES = ("Northern Plains",)
PRESSURED_TAS = ("Cardiometabolic", "Respiratory")

# Product lifecycle stages in the order the lifecycle chart stacks them.
LIFECYCLE_STAGES = ("Decline", "Mature", "Growth", "Launch")

# Counts of entities the planning brief expects (doctors, hospitals, reps).
EXPECTED_DOCTORS = 1500
EXPECTED_HOSPITALS = 150
EXPECTED_REPS = 50

# Annual revenue the plan targets, in crore.
REVENUE_TARGET_CR = 1450.0

# Marketing budget: its share of target revenue, and how the plan divides it between channels.
BUDGET_OF_REVENUE = 0.09
BUDGET_SHARES = {PRINT: 0.34, FIELD_SAMPLES: 0.24, PATIENT_PROGRAMS: 0.16, KOL: 0.14, DIGITAL: 0.12}


def month_index(month_id: int) -> int:
    """Months since year 0 for a YYYYMM id, so months can be counted and compared."""
    return (month_id // 100) * 12 + (month_id % 100 - 1)


def month_id_of(index: int) -> int:
    """Inverse of month_index."""
    return (index // 12) * 100 + index % 12 + 1


@dataclass(frozen=True)
class Calendar:
    """The monthly reporting window: the last closed month and how many months of history.

    TTM is the newest 12 closed months and PY the 12 before them; the first and
    last 6 and 12 months feed the planted-pattern checks. Month lists are plain
    literals so that filters on ``month_id`` reach the Parquet scan.
    """

    end_month: int = 202412
    history_months: int = 36
    forecast_months: int = 0
    fiscal_year_start: int = 4

    def months(self) -> list[int]:
        end = month_index(self.end_month)
        return [month_id_of(i) for i in range(end - self.history_months + 1, end + 1)]

    def newest(self, n: int, skip: int = 0) -> list[int]:
        hist = self.months()
        stop = len(hist) - skip
        return hist[max(0, stop - n):max(0, stop)]

    def oldest(self, n: int) -> list[int]:
        return self.months()[:n]

    @property
    def ttm(self) -> list[int]:
        return self.newest(12)

    @property
    def py(self) -> list[int]:
        return self.newest(12, skip=12)


DEFAULT_CALENDAR = Calendar()
