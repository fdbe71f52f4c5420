"""Filter rows by an arbitrarily large key set without shuffling them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.runtime import checkpoint, rows_per_task


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter on column ``key``, capped at ``width`` words so that it can be broadcast.

    False positives are possible, but false negatives are not. Rows with equal keys get the same result.
    """

    key: str
    width: int
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, including: "Sieve | None" = None) -> "Sieve":
        """Build a filter from the keys of ``df``, merged with the existing filter ``including`` if given."""
        width = including.width if including else rows_per_task(df.sparkSession)
        word, bit = _bit_position_sql(key, width)
        words = df.selectExpr(f"{word} as _word", f"shiftleft(1L, {bit}) as _bits")
        words = including.words.union(words) if including else words
        return cls(
            key,
            width,
            checkpoint(words.groupBy("_word").agg(F.expr("bit_or(_bits) as _bits"))),
        )

    def within(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        word, bit = _bit_position_sql(self.key, self.width)
        return df.join(
            F.broadcast(self.words),
            F.expr(f"_word = {word} and getbit(_bits, {bit}) = 1"),
            how,
        )


def _bit_position_sql(key: str, width: int) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and bit offset in the bitmap."""
    return (
        f"pmod(shiftright(xxhash64({key}), 6), {width})",
        f"int(xxhash64({key}) & 63)",
    )
