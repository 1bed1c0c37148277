"""Helper for aliasing multiple column expressions at once."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in ``agg`` or ``select``."""
    return [
        (
            expr(f"({expression}) AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]
