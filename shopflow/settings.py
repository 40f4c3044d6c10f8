"""Constants of the shop's data model."""

# The shop's local time is UTC+8; a "day" of an epoch value is its UTC+8 date.
LOCAL_OFFSET_SECONDS = 8 * 3600

# End date of an open (current) version or of an unfinished order.
OPEN_END = "9999-12-31"

# Name of the business database inside the change feed.
SHOP_DATABASE = "shopdb"

# Change types of the change feed.
CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")
BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")

# Business codes.
PAYMENT_SUCCESS = "1602"  # payment_status: paid
ORDER_CANCELLED = "1003"  # order_status: cancelled
ORDER_RECEIVED = "1004"  # order_status: received by the customer

# Money columns are decimal(16,2) everywhere.
MONEY = "decimal(16,2)"

# Trailing periods reported by the n-day reports.
RECENT_DAYS = (1, 7, 30)
