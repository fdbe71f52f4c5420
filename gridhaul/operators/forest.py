"""Subtree and root-path aggregations over a forest, using pointer doubling: O(log n) iterations for depth n."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.operators.joins import skew_join
from gridhaul.runtime import as_table, drop_working_tables, saved_counting


@dataclass(frozen=True)
class Forest:
    """Ancestor lookup tables for the non-root nodes of a forest.

    Attributes:
        jumps: Jump tables. The n-th maps each ``node`` to its ancestor ``up`` at distance 2 ** n, if it has one.
        places: The ``root`` and ``depth`` of each ``node``.
    """

    jumps: Sequence[DataFrame]
    places: DataFrame

    @classmethod
    def of(cls, parents: DataFrame) -> "Forest":
        """Build a forest from rows of ``node`` and its parent ``up``. Each cycle is broken at its smallest node."""
        initial_state = parents.selectExpr("node", "up", "1L as depth", "up as least")
        state, num_active = saved_counting(initial_state, save=as_table)
        states = []
        while num_active:
            states.append(state)
            stride = 1 << len(states)
            ancestors = state.selectExpr("node", "struct(up, depth, least) as above")
            next_state = skew_join(state, ancestors, {"node": "up"}).selectExpr(
                "node",
                "nvl(above.up, up) as up",
                "depth + nvl(above.depth, 0) as depth",
                "least(least, above.least) as least",
                "above.least < least as lowered",
            )
            prev_active, (state, num_active) = num_active, saved_counting(
                next_state, f"depth = {stride}", save=as_table
            )
            # If no node reached a root in this iteration, every active node is in a cycle or leads to one.
            if num_active == prev_active and state.where("lowered").isEmpty():
                acyclic_parents = as_table(
                    parents.join(state.where("least = node"), "node", "left_anti")
                )
                drop_working_tables(*states, state)
                return cls.of(acyclic_parents)
        jumps = [
            df.where(f"depth = {1 << n}").select("node", "up")
            for n, df in enumerate(states)
        ]
        return cls(jumps, state.selectExpr("node", "up as root", "depth"))

    def over_subtrees(
        self, df: DataFrame, group_cols: Sequence[str], aggs: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate the rows of each ``node`` and all its descendants, grouped by ``group_cols``.

        ``aggs`` maps column names to ``sum``, ``min`` or ``max``.
        """

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy("node", *group_cols).agg(
                *(F.expr(f"{func}({col}) as {col}") for col, func in aggs.items())
            )

        df = aggregate(df)
        for jump in self.jumps:
            propagated = skew_join(df, jump, ["node"]).withColumn(
                "node", F.expr("explode(array_compact(array(node, up)))")
            )
            prev_df, df = df, as_table(aggregate(propagated))
            drop_working_tables(prev_df)
        return df

    def highest_on_path(self, df: DataFrame, column: str) -> DataFrame:
        """Return the maximum of ``column`` over each ``node`` and its ancestors. Every non-root node needs a row."""
        for jump in self.jumps:
            ancestor_values = df.selectExpr("node", f"{column} as above")
            updated = skew_join(
                df.join(jump, "node", "left"), ancestor_values, {"node": "up"}
            )
            updated = updated.selectExpr(
                "node",
                f"greatest({column}, above) as {column}",
                f"above > {column} as rose",
            )
            prev_df, (df, num_changed) = df, saved_counting(
                updated, "rose", save=as_table
            )
            drop_working_tables(prev_df)
            if not num_changed:
                break
        return df.select("node", column)
