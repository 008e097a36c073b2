"""Column functions: typed extraction from text, rounding, bands, labels."""

from edulake.functions.columns import (
    channel_label,
    compact_day_to_iso,
    decimal_half_up,
    int_from_text,
    ratio_tenths,
    score_band,
    sorted_id_list,
    split_fields,
    unsigned_id,
    utc_timestamp,
)

__all__ = [
    "channel_label",
    "compact_day_to_iso",
    "decimal_half_up",
    "int_from_text",
    "ratio_tenths",
    "score_band",
    "sorted_id_list",
    "split_fields",
    "unsigned_id",
    "utc_timestamp",
]
