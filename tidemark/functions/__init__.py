"""Scalar column expressions: text parsing and exact money arithmetic."""

from tidemark.functions.money import (  # re-exported for users
    MONEY,
    as_money,
    avg_half_up,
    format_amount,
    mean_half_up,
    money_sum,
    round_money,
    sum_half_up,
)
from tidemark.functions.text import (
    EMAIL_PATTERN,
    NULL_TOKENS,
    amount_from_text,
    id_from_text,
    timestamp_from_text,
    clean_text,
    format_timestamp,
    is_valid_email,
    month_key,
    normalize_email,
    null_if_token,
    parse_amount,
    parse_id,
    parse_path_integer,
    parse_timestamp,
    strip_text,
)

__all__ = [
    "MONEY", "as_money", "avg_half_up", "format_amount", "mean_half_up", "money_sum",
    "round_money", "sum_half_up", "EMAIL_PATTERN", "NULL_TOKENS", "amount_from_text", "id_from_text",
    "timestamp_from_text", "clean_text",
    "format_timestamp", "is_valid_email", "month_key", "normalize_email", "null_if_token",
    "parse_amount", "parse_id", "parse_path_integer", "parse_timestamp", "strip_text",
]
