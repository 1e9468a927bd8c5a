"""Business rules for flagging anomalous order lines."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_DISCOUNT = Decimal("0.8")

RULES = {
    "sales_lte_zero": "sales <= 0",
    "discount_out_of_range": f"discount < 0 OR discount > {MAX_DISCOUNT}",
    "quantity_lte_zero": "quantity <= 0",
    "profit_exceeds_sales": "profit > sales",
}


def rule_violation_flags() -> dict[str, Column]:
    """Return one violation flag per rule. Null inputs are not violations, so the flags are never null."""
    return {
        name: expr(f"coalesce({condition}, false)") for name, condition in RULES.items()
    }


def is_anomaly() -> Column:
    """Return whether the order line violates any rule."""
    return reduce(or_, rule_violation_flags().values())
