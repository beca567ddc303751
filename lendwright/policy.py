"""The library's lending rules, used as default values for job parameters."""

from datetime import date
from decimal import Decimal

# No fine accrues during the grace period; each day after it incurs the daily fine.
GRACE_DAYS = 30
DAILY_FINE = Decimal("0.50")

# Lookback windows for active members (by loan date) and new members (by registration date).
ACTIVE_MONTHS = 18
NEW_MEMBER_DAYS = 1250

# Books priced strictly above this are premium books.
PREMIUM_PRICE = Decimal("6.00")

# The two valid values of books.status. Any other value is treated as unavailable.
AVAILABLE = "yes"
OUT = "no"

# Desk message prefixes shown to members, followed by the ISBN or title (MISSING_VALUE if null).
ISSUED_NOTICE = "Book records added successfully for book isbn : "
UNAVAILABLE_NOTICE = (
    "Sorry to inform you the book you have requested is unavailable book_isbn: "
)
RETURNED_NOTICE = "Thank you for returning the book: "
MISSING_VALUE = "<NULL>"

# The last day of the latest closed lending year, and the billing date for fines from the following
# circulation period. When called from Python, the period-close run_* jobs default to these dates so
# that reruns are reproducible. The standard reports, the CLI and the functions underlying all jobs
# default to today.
CLOSING_DATE = date(2025, 8, 31)
BILLING_DATE = date(2025, 10, 31)
