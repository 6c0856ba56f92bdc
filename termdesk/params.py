"""Shared defaults for report parameters."""

import datetime as dt

# The process change (fix calls by phone first) took effect at midnight starting 16 Nov 2016.
DEFAULT_CUTOFF = dt.datetime(2016, 11, 16, 0, 0, 0)

# Load time used when a staff row carries no hire date.
DEFAULT_LOAD_TIME = dt.datetime(2017, 2, 1, 0, 0, 0)

# Exact status spellings the reports compare with.
STATUS_OPEN = "Open"
STATUS_CLOSED = "Closed"
CANONICAL_STATUSES = ("Open", "Closed", "Pending", "Cancelled")

# Comment phrases, given as written and upper-cased before comparing.
PHONE_FIX_PHRASE = "Fixed through Phone"
RESET_FIX_PHRASE = "reset terminal and tested ok"
MISSING_COMMENT_PLACEHOLDER = "Comment not updated by Engineer"

PERIOD_BEFORE = "Before Solution"
PERIOD_AFTER = "After Solution"
