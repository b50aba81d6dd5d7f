"""A semantic layer: named dimensions and measures over one source table.

A query picks any dimensions and measures; measures are re-aggregated at
the chosen grain, and filters apply to dimensions before aggregation.  The
query compiles to one ``groupBy().agg()``, so Catalyst plans it like any
other aggregate (partial aggregation, pushed-down filters, pruned columns).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DIMS = "__dims"


@dataclass
class MetricView:
    name: str
    source: DataFrame
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]
    comment: str = ""

    @staticmethod
    def dim(name: str) -> Column:
        """A dimension of the view, for building a filter Column."""
        return F.col(DIMS).getField(name)

    def _filter(self, where) -> Column | None:
        if where is None or isinstance(where, Column):
            return where
        conds = []
        for name, value in where.items():
            if name not in self.dimensions:
                raise KeyError(f"{self.name} has no dimension {name}")
            d = self.dim(name)
            conds.append(d.between(F.lit(value[0]), F.lit(value[1])) if isinstance(value, tuple)
                         else d == F.lit(value))
        return reduce(lambda a, b: a & b, conds) if conds else None

    def query(self, dimensions: Sequence[str] = (), measures: Sequence[str] = (),
              where: Mapping[str, object] | Column | None = None, order_by: Sequence[str] = ()) -> DataFrame:
        """Rows at the grain of ``dimensions`` with the chosen ``measures``.

        ``where`` filters dimensions before aggregation: a mapping of
        dimension to a value (equality) or a (low, high) pair (inclusive
        range), or a Column built from ``MetricView.dim``.  Dimensions are
        kept in one struct column, so their names never clash with source
        columns.  ``order_by`` items are SQL sort expressions over the
        output names, e.g. "`First Pass Yield` ASC".
        """
        unknown = [d for d in dimensions if d not in self.dimensions]
        unknown += [m for m in measures if m not in self.measures]
        if unknown:
            raise KeyError(f"{self.name} has no {unknown}")
        dims = F.struct(*[F.expr(expr).alias(name) for name, expr in self.dimensions.items()])
        base = self.source.withColumn(DIMS, dims)
        cond = self._filter(where)
        if cond is not None:
            base = base.filter(cond)
        keys = [self.dim(d).alias(d) for d in dimensions]
        aggs = [F.expr(self.measures[m]).alias(m) for m in measures]
        out = base.groupBy(*keys).agg(*aggs) if aggs else base.select(*keys).distinct()
        if order_by:
            out = out.orderBy(*[F.expr(o) for o in order_by])
        return out
