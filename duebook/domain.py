"""Debt collection codes and default dates shared by all jobs.

Codes are matched exactly: ``Kept`` and ``kept `` do not match ``kept``. A misspelt code is preserved
as a distinct value so that it can be corrected at the source.
"""

from datetime import date

# Default reporting period. Jobs take these as parameters and never derive them from the system clock.
BOOK_START = date(2024, 1, 1)
LAST_CLOSED_DAY = date(2026, 5, 31)
AS_OF = date(2026, 6, 1)

# Account statuses.
OPEN_STATUSES = ("active", "ptp_pending", "legal")
PAID_UP_STATUSES = ("settled", "paid_in_full")
CLOSED_STATUSES = (*PAID_UP_STATUSES, "written_off")

# Promise-to-pay (PTP) statuses.
PROMISE_KEPT = "kept"
PROMISE_BROKEN = "broken"
PROMISE_PENDING = "pending"

# Contact attempt outcomes, from least to most productive.
PROMISE_TO_PAY = "promise_to_pay"
CONTACT_OUTCOMES = (
    "no_answer",
    "voicemail",
    "wrong_number",
    "call_back_requested",
    "dispute",
    "refused_to_pay",
    PROMISE_TO_PAY,
    "payment_made",
)
