"""Column-level helpers built from Spark's own functions."""

from retailcast.functions.columns import (
    blank_to_zero,
    customer_number,
    date_slice,
    normalized_name,
    nz,
    pad_id,
    pair_key,
    parse_iso_date,
    safe_name,
    seeded_uniform,
    split_pair_key,
    var_samp_exact,
)

__all__ = [
    "blank_to_zero",
    "customer_number",
    "date_slice",
    "normalized_name",
    "nz",
    "pad_id",
    "pair_key",
    "parse_iso_date",
    "safe_name",
    "seeded_uniform",
    "split_pair_key",
    "var_samp_exact",
]
