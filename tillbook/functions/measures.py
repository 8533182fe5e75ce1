"""Sales measures. Monetary amounts use decimal types for both line items and totals."""

LINE_AMOUNT_TYPE = "DECIMAL(18,2)"
TOTAL_AMOUNT_TYPE = "DECIMAL(38,2)"


def gross_amount(quantity: str, unit_price: str) -> str:
    """Return quantity times unit price, or null if either is null or the result overflows."""
    return f"try_cast({quantity} * {unit_price} AS {LINE_AMOUNT_TYPE})"


def discount_amount(gross: str, net: str) -> str:
    """Return gross minus net (possibly negative), or null if either is null or the result overflows."""
    return f"try_cast({gross} - {net} AS {LINE_AMOUNT_TYPE})"


def total(amount: str) -> str:
    """Sum an amount, returning null if there are no non-null values."""
    return f"CAST(sum({amount}) AS {TOTAL_AMOUNT_TYPE})"


def sum_or_zero(amount: str) -> str:
    """Sum an amount, returning 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_AMOUNT_TYPE})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


# Aggregates that sales reports compute for each group of fact rows.
SALES_TOTALS = {
    "line_count": "count(order_id)",
    "order_count": "count(DISTINCT order_id)",
    "quantity": "sum(quantity)",
    "gross": total("gross_sales_amount"),
    "net": total("net_sales_amount"),
    "discount": total("discount_amount"),
}
