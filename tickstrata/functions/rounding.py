"""Exact sums and HALF_UP rounding (ties away from zero), based on the decimal representation of doubles.

The functions take and return Spark SQL strings so they can be used in persistent views. Exact values are decimals
with scale 18. Unlike a sum of doubles, their sum is independent of row order for any number of rows.
"""

EXACT_DECIMAL = "decimal(38, 18)"


def to_decimal(value: str) -> str:
    """Cast a double to an exact decimal, returning null on overflow."""
    return f"try_cast({value} AS {EXACT_DECIMAL})"


def exact_product(left: str, right: str) -> str:
    """Return the product of two doubles as an exact decimal. Very large factors (about 1e9+) multiply as doubles."""
    # These are the highest precisions for which Spark keeps the product at scale 18.
    decimal_product = (
        f"try_cast({left} AS decimal(27, 18)) * try_cast({right} AS decimal(28, 18))"
    )
    return f"coalesce({decimal_product}, {to_decimal(f'{left} * {right}')})"


def exact_sum(exact_value: str, value: str) -> str:
    """Sum exact decimals. Return null rather than a partial sum on overflow or if a value has no exact decimal."""
    return f"if(count({exact_value}) = count({value}), try_sum({exact_value}), NULL)"


def round_value(value: str, digits: int) -> str:
    """Round a stored number using its shortest decimal representation, e.g. 2.00005 to 2.0001.

    Spark's ``round`` does this through BigDecimal. That is only needed for values near a tie or too large to
    scale; for all others, plain double arithmetic gives the same result several times faster.
    """
    scaled = f"{value} * 1e{digits}"
    can_use_fast_path = (
        f"abs({scaled}) < 1e14 AND abs({scaled} - rint({scaled})) < 0.45d"
    )
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({can_use_fast_path}, rint({scaled}) / 1e{digits} + 0d, round({value}, {digits}))"


def round_total(exact_total: str, total: str, digits: int) -> str:
    """Round the exact sum. If it is null, use the double sum, which is then too large to have a fractional part."""
    return f"coalesce(double(round({exact_total}, {digits})), round({total}, {digits}))"


def round_quotient(
    exact_dividend: str, exact_divisor: str, quotient: str, digits: int
) -> str:
    """Round a quotient of exact decimals. Use the double ``quotient`` if an operand is null or the result is too large.

    Decimal division itself rounds and could turn 0.1049999 into a tie. Integer division only truncates.
    """
    scaled = f"try_multiply(try_cast({exact_dividend} AS {EXACT_DECIMAL}), {10 ** (digits + 1)}BD)"
    truncated = f"if(abs({quotient}) < 1e{14 - digits}, {scaled} div nullif({exact_divisor}, 0), NULL)"
    return f"if({exact_divisor} = 0, NULL, coalesce(round({truncated}, -1) / 1e{digits + 1}, round({quotient}, {digits})))"
