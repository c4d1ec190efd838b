from tessera.functions.columns import (
    before_first_comma,
    between_first_and_second_comma,
    business_date,
    date_prefix,
    epoch_millis_floor,
    flag_is_one,
    framed_json,
    is_json,
    url_decode_plus,
    zero_if_null,
)

__all__ = [
    "before_first_comma",
    "between_first_and_second_comma",
    "business_date",
    "date_prefix",
    "epoch_millis_floor",
    "flag_is_one",
    "framed_json",
    "is_json",
    "url_decode_plus",
    "zero_if_null",
]
