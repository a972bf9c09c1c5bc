"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def named_columns(**exprs: str | Column) -> list[Column]:
    """Alias each SQL string or Column with its keyword name, for use in ``select`` or ``agg``."""
    return [
        F.expr(f"({expr}) AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def evaluate_once(**exprs: str | Column) -> Column:
    """Like :func:`named_columns`, but for expensive expressions used in downstream filters.

    Spark inlines a projected expression into every predicate that references it. A generator
    blocks this pushdown, so text is parsed once regardless of how many filters follow.
    """
    return inline(array(struct(*named_columns(**exprs))))


def quantize_to_millionths(expr: str) -> Column:
    """Scale a non-negative value by 1e6 and round, so floating-point error cannot affect ranking.

    The result stays a double because ``floor`` would clamp very large values to the same bigint.
    """
    shifted = f"(({expr}) * 1e6 + 0.5D)"
    return F.expr(f"{shifted} - {shifted} % 1")
