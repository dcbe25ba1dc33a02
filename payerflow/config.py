"""Business codes, texts and thresholds of the claims lifecycle.

The values are the payer's published rules; jobs take them from here so a
deployment can change a threshold in one place.
"""

from datetime import datetime

# Business date of the claims snapshot the packaged queries run against.
SNAPSHOT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)

# Claim and line statuses.
STATUS_SUBMITTED = "16"
STATUS_MEMBER_FAILED = "11"
STATUS_PROVIDER_FAILED = "12"
STATUS_DATES_FAILED = "13"
STATUS_TAX_FAILED = "14"
STATUS_ERRORED = "15"
STATUS_CORE = "01"
STATUS_PAID = "02"
STATUS_ZERO_PAID = "91"

# Submitted provider roles.
ROLE_BILLING = "85"
ROLE_SERVICING = "77"

# Reject reasons written by the checks, by status.
REJECT_TEXT = {
    "11": "Invalid member details submitted on claim",
    "12": "INVALID PROVIDER DETAILS SUBMITTED ON CLAIM",
    "13": "Service Span dates are not in same month and year",
    "14": "Provider Tax ID is incorrect for submitted Claim",
}
# Reject reasons written when a failed claim has no reject row yet (the
# provider text keeps its historical spelling).
BACKFILL_REJECT_TEXT = {
    "11": "Invalid member details submitted on claim",
    "12": "Invalid Provider details submiteed on claim",
    "13": "Service Span dates are not in same month and year",
    "14": "Provider Tax ID is incorrect for submitted Claim",
}

# Claim id numbering: a seven-digit sequence that cycles.
CLAIM_SEQ_WIDTH = 7
CLAIM_SEQ_MAX = 9_999_999

# Member numbers start after this offset.
MEMBER_ID_OFFSET = 50_000

# Payment.
PAYMENT_REFUSED_TEXT = "CLAIM ALREADY PAID OR DENIED"
UNKNOWN_CLAIM_TEXT = "CLAIM NOT FOUND"
RECEIVABLE_PREFIX = "ARI"
RECEIVABLE_DENIED = "MO"
RECEIVABLE_REDUCED = "MR"

# Recovery error codes and messages.
RECOVERY_ERRORS = {
    50001: "CLCL_ID cannot be NULL or empty.",
    50002: "PRPR_ID cannot be NULL or empty.",
    50003: "Recovery amount must be greater than zero.",
    50004: "No active ACPR recovery record found for the Claim and Provider.",
    50005: "ACPR recovery balance is already zero.",
    50006: "Recovery amount cannot exceed remaining ACPR NET amount.",
}

# Collections.
VA_WARNING_CODE = "8017"
COLLECTABLE_MR_CODES = ("THS", "VXD", "PHI")
MIN_COLLECTABLE = 25
LIVE_STATUSES = ("OPEN", "HOLD", "REOPEN")
WRITE_OFF_LIMIT = 100
