"""Shared vocabularies and names of the order-line data."""

from __future__ import annotations

#: The four departments the propensity models target, as stored.
TARGET_DEPARTMENTS = ("Knit Tops", "Woven Shirts", "Dresses", "Pants")

#: The three product lines of ``end_use_desc``.
END_USES = ("Core", "Everyday", "Travel")

#: Money and quantity measures summed over a lookback window.
LOOKBACK_MEASURES = (
    "original_retail_price_amt", "shipped_cost_amt", "shipped_sold_amt", "shipped_qty",
    "returned_cost_amt", "returned_sold_amt", "returned_qty", "ordered_cost_amt",
    "ordered_sold_amt", "ordered_qty",
)

#: Customer history dates whose presence is a feature.
HISTORY_DATES = (
    "first_order_date", "first_catalog_order_date", "first_retail_order_date",
    "first_web_order_date", "prior_order_date",
)

#: Category vocabularies of the rolling and monthly category mix:
#: (feature prefix, source column, [(suffix, values matched exactly), ...]).
CATEGORY_MIX = (
    ("end_use", "end_use_desc", (("core", ("Core",)), ("everyday", ("Everyday",)), ("travel", ("Travel",)))),
    ("channel", "master_channel", (("d", ("D",)), ("r", ("R",)))),
    ("price", "price_cd", (("fp", ("FP",)), ("sp", ("SP",)))),
    (
        "pay",
        "pay_type_cd",
        (
            ("house", ("HOUSE",)), ("credit1", ("CREDIT1",)), ("credit2", ("CREDIT2",)),
            ("credit3", ("CREDIT3",)), ("credit4", ("CREDIT4",)), ("debit", ("DEBIT",)),
            ("cash", ("CASH",)), ("check", ("CHECK",)),
            ("other", ("GIFT", "STORECR", "LAYAWAY", "WIRE", "MO", "COUPON", "EMP", "")),
        ),
    ),
    (
        "fabric",
        "fabric_category_desc",
        (
            ("cotton_cotton_blend", ("Cotton/Cotton Blend",)),
            ("synthetic_syn_blend", ("Synthetic/Syn Blend",)),
            ("linen_linen_blend", ("Linen/Linen Blend",)),
        ),
    ),
)


def department_slug(department: str) -> str:
    """``'Knit Tops'`` -> ``'knit_tops'``."""
    from retailcast.functions.columns import safe_name

    return safe_name(department)
