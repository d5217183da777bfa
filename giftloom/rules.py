"""Business rules shared by all jobs."""

from datetime import date

# Event names in the log.
LOGIN_EVENT = "login"
PAYMENT_EVENT = "order_finish"
PURCHASE_EVENT = "diamond_consume"

# Purchases and payments with an earlier partition date are unreliable.
HISTORY_START = date(2020, 8, 1)

# Offer eligibility and frequency limits.
ACTIVE_HOURS = 24
MIN_TENURE_DAYS = 7
COOLDOWN_DAYS = 7

# Attribution window: a payment within this many hours after an offer counts as a conversion.
CONVERSION_HOURS = 168

# Offer composition.
SHORTLIST_SIZE = 50
GIFTS_PER_OFFER = 3
TIERS = ("low", "medium", "high")

# Catalogue substrings that identify outfit purchases and the classes excluded from offers.
OUTFIT_MARKER = "购买服装"
EXCLUSION_MARKER = "培養"

# Offer placeholders: the item of a randomly filled slot, and the ID of an unmapped gift.
FILLER_ITEM = "隨機補商品"
MISSING_GIFT = "empty"

MODEL_NAME = "gift_ranker"
