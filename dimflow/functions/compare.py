"""Change detection between a table row and a batch row.

Two semantics exist. The plain one (``t.c != s.c`` folded with OR) is blind to
changes to or from NULL, because any comparison with NULL is unknown and an
unknown condition counts as false. The null-safe one treats NULL as a value:
NULL equals NULL and differs from everything else. Both work on arrays and
structs, which Spark compares element by element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import any_of, c, is_true, s


def differs_null_safe(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)


def differs_plain(left: Column, right: Column) -> Column:
    return is_true(left != right)


def column_differs(name: str, null_safe: bool = True, old=c, new=s) -> Column:
    """Whether batch column ``name`` differs from the table's, in a merge join.

    ``old`` and ``new`` give the columns of a table row and a batch row found elsewhere.
    """
    test = differs_null_safe if null_safe else differs_plain
    return test(old(name), new(name))


def row_differs(columns: list[str], null_safe: bool = True, old=c, new=s) -> Column:
    """True when any of ``columns`` differs between table and batch; never NULL."""
    return is_true(any_of([column_differs(n, null_safe, old, new) for n in columns]))


def changed_column_names(columns: list[str], null_safe: bool = True) -> Column:
    """Array of the names of the differing columns, in the order given."""
    flagged = F.array(*[F.when(column_differs(n, null_safe), F.lit(n)) for n in columns])
    return F.filter(flagged, lambda x: x.isNotNull())


def keys_equal(keys: list[str]) -> Column:
    """Join condition of a merge: plain equality, so NULL keys never match."""
    cond = None
    for k in keys:
        term = c(k) == s(k)
        cond = term if cond is None else cond & term
    return cond
