"""Column expressions shared by the jobs."""
from pulsegrid.functions.parsing import (
    floor_to,
    nan_to_null,
    parse_decimal,
    parse_epoch_second,
    parse_single,
    stamp_date,
    trim_spaces_tabs,
    trim_white,
)
from pulsegrid.functions.payload import decode_payloads, encode_payload

__all__ = [
     "floor_to", "nan_to_null",
    "parse_decimal", "parse_epoch_second", "parse_single", "stamp_date", "trim_spaces_tabs",
    "trim_white", "decode_payloads", "encode_payload",
    
]
