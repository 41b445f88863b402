"""Deterministic deduplication: keep one row per key based on column values, regardless of arrival order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DedupRule:
    """Keeps the minimum row per key, comparing the ``order`` columns with nulls last.

    The row is selected with a plain ``min``, which supports partial aggregation before the shuffle. A key with a
    billion duplicates therefore shuffles one row per task, and the aggregate can be used as streaming state.
    """

    key: Sequence[str]
    # All non-key columns, in order of sort priority.
    order: Sequence[str]
    # A SQL expression compared before ``order``, such as a negated timestamp to keep the latest row.
    first: str | None = None

    def version(self) -> Column:
        """Pack the non-key columns into a sortable struct. The row with the smallest struct is kept."""
        sort_exprs = [(self.first, "first")] if self.first else []
        sort_exprs += [(f"`{name}`", name) for name in self.order]
        fields = ", ".join(
            f"isnull({expr}) AS `no_{name}`, {expr} AS `{name}`"
            for expr, name in sort_exprs
        )
        return F.expr(f"struct({fields})")

    def unpack(self, version_col: str) -> list[str]:
        """Return the key columns and the fields packed in ``version_col``, for use in a ``select``."""
        return [*self.key, *(f"{version_col}.{name}" for name in self.order)]

    def apply(self, df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*self.key).agg(F.min(self.version()).alias("best"))
        return deduplicated.select(*self.unpack("best")).select(*df.columns)
