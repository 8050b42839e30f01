"""Column-level building blocks: quoting, literals, change tests, parsing."""

from .columns import (
    SOURCE_FLAG,
    SOURCE_PREFIX,
    TARGET_FLAG,
    all_of,
    any_of,
    as_column,
    c,
    is_true,
    quote,
    s,
    timestamp_literal,
)
from .compare import (
    changed_column_names,
    column_differs,
    differs_null_safe,
    differs_plain,
    keys_equal,
    row_differs,
)
from .timestamps import is_valid_bound, parse_strict_timestamp

__all__ = [
    "SOURCE_FLAG",
    "SOURCE_PREFIX",
    "TARGET_FLAG",
    "all_of",
    "any_of",
    "as_column",
    "c",
    "changed_column_names",
    "column_differs",
    "differs_null_safe",
    "differs_plain",
    "is_true",
    "is_valid_bound",
    "keys_equal",
    "parse_strict_timestamp",
    "quote",
    "row_differs",
    "s",
    "timestamp_literal",
]
