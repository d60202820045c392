"""Resolve which column of a sales table plays each role, from header names.

A header matches a role when its whole text, ignoring case, is one of the
role's spellings, where one space, underscore or hyphen may stand between
words.  When several columns match, the leftmost wins.  ``user_id`` and
``payment_method`` are fallbacks for the customer and payment roles, used
only when no other spelling is present.  ``order_id`` is matched exactly.
"""

from __future__ import annotations

import re

#: Role spellings of the dashboard (tier 1 = fallback only).
ROLE_SPELLINGS = [
    ("order_datetime", 0, ["order datetime", "order date", "txn date", "date"]),
    ("customer_id", 0, ["customer id", "cust id", "customer"]),
    ("customer_id", 1, ["user id"]),
    ("gender", 0, ["gender", "sex"]),
    ("age", 0, ["age", "age years"]),
    ("age_group", 0, ["age group"]),
    ("city", 0, ["city", "location", "region"]),
    ("store_format", 0, ["store format", "format", "store type"]),
    ("department", 0, ["department", "dept"]),
    ("category", 0, ["category", "product category"]),
    ("brand", 0, ["brand"]),
    ("sku_id", 0, ["sku id", "sku", "product id", "item id"]),
    ("quantity", 0, ["quantity", "qty", "units"]),
    ("unit_price", 0, ["unit price after discount aed", "unit price", "price"]),
    ("discount", 0, ["discount aed", "discount", "promo", "markdown"]),
    ("line_value", 0, ["line value aed", "net sales", "revenue", "sales", "amount", "total price"]),
    ("channel", 0, ["channel"]),
    ("payment", 0, ["payment", "tender", "method"]),
    ("payment", 1, ["payment method"]),
    ("nationality_group", 0, ["nationality group", "nationality"]),
]


def _pattern(spellings: list[str]) -> re.Pattern:
    words = ["[ _-]?".join(re.escape(w) for w in s.split(" ")) for s in spellings]
    return re.compile("^(" + "|".join(words) + ")$", re.IGNORECASE)


def resolve_roles(columns: list[str], overrides: dict[str, str | None] | None = None) -> dict[str, str | None]:
    """Map each role to the column that plays it (or None).

    ``overrides`` fixes a role to a column, or to None to switch it off.
    Headers that collide after trimming and case folding are rejected,
    since Spark resolves column names without case.
    """
    folded = [c.strip().lower() for c in columns]
    if len(set(folded)) != len(folded):
        raise ValueError(f"column names collide ignoring case and spaces: {columns}")
    roles: dict[str, str | None] = {}
    best: dict[str, tuple[int, int]] = {}
    for role, tier, spellings in ROLE_SPELLINGS:
        pat = _pattern(spellings)
        for pos, name in enumerate(columns):
            if pat.match(name.strip()):
                rank = (tier, pos)
                if role not in best or rank < best[role]:
                    best[role], roles[role] = rank, name
                break
    roles["order_id"] = "order_id" if "order_id" in columns else None
    for role, _, _ in ROLE_SPELLINGS:
        roles.setdefault(role, None)
    if overrides:
        roles.update(overrides)
    return roles
