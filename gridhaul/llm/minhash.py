"""Compact document fingerprints from which the overlap of two texts can be estimated.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the smallest
hash of each bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few
bits per bin are stored (Li and König, 2010). All of it is built-in SQL on one row: nothing is shuffled.
"""

import json
import random
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.columns import WORD_PATTERN, let, null_to_empty


@dataclass(frozen=True)
class MinHash:
    """The layout of a fingerprint. Only fingerprints of the same layout can be compared.

    Attributes:
        bins: How many minima are kept; a power of two.
        bits: How many bits of each are stored; a power of two up to 32.
        shingle_words: The length of a shingle.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit numbers"
            )

    def with_fingerprints(
        self, docs: DataFrame, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add to every row the fingerprint of a text column, packed into an array of longs.

        Case and the amount of whitespace do not matter. A text shorter than a shingle is one shingle,
        so null, empty and blank texts share a fingerprint. No other column is read.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0
        )
        minima = let(
            F.sort_array(let(words, self._shingle_hashes)), self._first_of_each_bin
        )
        return docs.withColumn(name, let(let(minima, self._densified), self._packed))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of the shingles behind two fingerprints, from 0 to 1.

        Bins with different minima still agree once in ``2 ** bits``; that share is taken out.
        """
        lowest_bits = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def differing_bins(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(lowest_bits)
            )

        differing = F.aggregate(
            F.zip_with(left, right, differing_bins),
            F.lit(0),
            lambda total, more: total + more,
        )
        estimate = 1 - differing / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, words: Column) -> Column:
        count = F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
        shingles = F.arrays_zip(
            *(F.slice(words, start + 1, count) for start in range(self.shingle_words))
        )
        hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array(F.xxhash64(F.lit("")))
        )

    def _bin(self, value: Column) -> Column:
        return F.shiftrightunsigned(value, 65 - self.bins.bit_length())

    def _first_of_each_bin(self, ordered: Column) -> Column:
        """The leading bits of a hash name its bin, so in sorted order each bin starts with its minimum."""
        return F.filter(
            ordered,
            lambda value, at: ~self._bin(value).eqNullSafe(
                self._bin(F.get(ordered, at - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """The stored bits of all bins. An empty bin borrows from the first filled one that it probes.

        A minimum is hashed with the number of the bin that uses it. Otherwise the copies of one
        borrowed value would all agree by chance together, and short texts would often look alike.
        """
        orders = F.from_json(
            F.lit(json.dumps(probe_orders(self.bins))), "array<array<long>>"
        )

        def low_bits(filled: Column, order: Column) -> Column:
            own = F.get(minima, F.array_position(filled, order[0]) - 1)
            borrowed = F.get(
                minima,
                F.array_position(filled, F.array_intersect(order, filled)[0]) - 1,
            )
            return F.xxhash64(F.coalesce(own, borrowed), order[0]).bitwiseAND(
                (1 << self.bits) - 1
            )

        filled_bins = F.transform(minima, lambda value: self._bin(value))
        return let(
            filled_bins,
            lambda filled: F.transform(orders, lambda order: low_bits(filled, order)),
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits

        def pack(start: Column) -> Column:
            group = F.slice(values, start, per_long)
            nothing = F.lit(0).cast("long")
            return F.aggregate(
                group,
                nothing,
                lambda packed, value: F.shiftleft(packed, self.bits).bitwiseOR(value),
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_long)), pack
        )


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


@cache
def probe_orders(bins: int) -> list[list[int]]:
    """For each bin, itself and then the others in the order in which its random probes first reach them.

    The probes depend on the bin alone. Listing them beforehand stands in for a loop of unknown length.
    """
    orders = []
    for own in range(bins):
        probes, reached = random.Random(own), {own: None}
        while len(reached) < bins:
            reached.setdefault(int(probes.random() * bins))
        orders.append(list(reached))
    return orders
