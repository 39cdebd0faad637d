"""Row-level validation rules for the typed sources, mapping rule names to violation conditions.

A condition that evaluates to null is not a violation, so nulls pass every length and range rule.
"""

from larder.decoding.documents import PRICE_IN_RANGE
from larder.functions.times import is_outside_calendar

MAX_NAME_LENGTH = 255

USER_RULES = {"name_null": "name IS NULL", "login_null": "login IS NULL"}

RESTAURANT_RULES = {
    "name_null": "name IS NULL",
    "name_length": f"length(name) > {MAX_NAME_LENGTH}",
}

MENU_ENTRY_RULES = {
    "product_id_null": "product_id IS NULL",
    "product_name_null": "product_name IS NULL",
    "price_null": "price IS NULL",
    "price_range": f"NOT {PRICE_IN_RANGE}",
}

ORDER_RULES = {
    "date_null": "order_date IS NULL",
    "year_range": is_outside_calendar("order_date"),
    "status_null": "final_status IS NULL",
    "restaurant_null": "restaurant_id IS NULL",
    "user_null": "user_id IS NULL",
}

RANK_RULES = {
    "percent_range": "bonus_percent < 0",
    "threshold_range": "min_payment_threshold < 0",
}
