"""Column expressions that type loose sale text; all run inside the JVM."""

from salesmart.functions.rules import (
    blank_key,
    decimal_rule,
    date_rule,
    integer_rule,
    is_present,
    month_start,
    non_blank,
    source_key,
)

__all__ = [
    "blank_key", "decimal_rule", "date_rule", "integer_rule", "is_present",
    "month_start", "non_blank", "source_key",
]
