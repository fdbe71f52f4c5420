"""The evaluated requests of a batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from gridhaul.changes.operations import Operation, is_one_of
from gridhaul.operators.joins import union_all


@dataclass(frozen=True)
class Ledger:
    """One row per request: ``seq``, ``op``, ``turn``, ``outcome``, its arguments, and the records of
    :mod:`gridhaul.changes.facts` as of immediately before the request.

    Rows are split into sections, each with the columns of its own operations. ``size`` is an upper
    bound on the total row count.
    """

    sections: Sequence[tuple[Sequence[Operation], DataFrame]]
    size: int

    @property
    def operations(self) -> list[Operation]:
        return [
            operation for operations, _ in self.sections for operation in operations
        ]

    def __contains__(self, name: str) -> bool:
        return any(operation.name == name for operation in self.operations)

    def of(self, *names: str) -> DataFrame:
        """Return the requests of the named operations, at least one of which must be in the batch."""
        dfs = []
        for operations, df in self.sections:
            if matching_operations := [
                operation for operation in operations if operation.name in names
            ]:
                dfs.append(df.where(is_one_of(matching_operations)))
        if not dfs:
            raise KeyError(f"the batch has none of {', '.join(names)}")
        return union_all(dfs)

    def accepted(self, *names: str) -> DataFrame:
        return self.of(*names).where("outcome = 'accepted'")

    def where(self, condition: Column) -> "Ledger":
        """Return a filtered ledger, such as the requests of one week."""
        return Ledger(
            [(operations, df.where(condition)) for operations, df in self.sections],
            self.size,
        )
