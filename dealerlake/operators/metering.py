"""Collect DataFrame metrics during a write, without a second pass over the data."""

from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dealerlake.functions.expressions import alias_expressions


class RowMetrics:
    """Observe the row count and any additional named SQL aggregates of a DataFrame.

    Build the query on the ``rows`` attribute and run one action. Reading a metric blocks until that action completes.
    """

    def __init__(self, rows: DataFrame, **aggregates: str) -> None:
        self._source = rows
        self._aggregates = [
            F.expr(aggregate)
            for aggregate in alias_expressions({"count": "count(*)", **aggregates})
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    @property
    def count(self) -> int:
        """The number of rows."""
        return self["count"]

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        try:
            return self._observation.get
        except Py4JJavaError:
            # Nothing is observed if Spark prunes this branch of the plan, so compute the metrics directly.
            return self._source.select(*self._aggregates).first().asDict()
