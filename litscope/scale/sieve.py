"""Prefiltering of a large table by a batch of keys to reduce shuffle volume."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.scale.scratch import materialize
from litscope.scale.sizing import is_broadcastable

# The bitmap is broadcast, so its size is capped regardless of the number of keys.
MAX_BITMAP_BYTES = 64 * 2**20
# Below the size cap, the false positive rate is about 1 / BITS_PER_KEY.
BITS_PER_KEY = 64


def _bitmap_slot(on: Sequence[str], n_bits: int) -> dict[str, Column]:
    bit_index = F.pmod(F.xxhash64(*on), F.lit(n_bits)) + 1
    return {
        "_bucket": F.bitmap_bucket_number(bit_index),
        "_bit": F.bitmap_bit_position(bit_index),
    }


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter of a batch's keys: no false negatives, but more false positives as it fills up."""

    on: Sequence[str]
    n_bits: int
    bitmaps: DataFrame

    @classmethod
    def of(
        cls, batch: DataFrame, on: Sequence[str], max_bytes: int = MAX_BITMAP_BYTES
    ) -> "Sieve":
        """Build the filter from the batch's keys."""
        keys = batch.select(*on)
        n_bits = min(8 * max_bytes, BITS_PER_KEY * keys.count() + 1)
        # Shuffling the bit positions is cheaper than having every task build and send a full bitmap.
        slots = (
            keys.withColumns(_bitmap_slot(on, n_bits))
            .select("_bucket", "_bit")
            .distinct()
            .repartition("_bucket")
        )
        return cls(
            on,
            n_bits,
            materialize(
                slots.groupBy("_bucket").agg(
                    F.bitmap_construct_agg("_bit").alias("_map")
                )
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches for the batch and definite non-matches."""
        byte = F.conv(
            F.hex(F.substring("_map", F.shiftright("_bit", 3).cast("int") + 1, 1)),
            16,
            10,
        ).cast("int")
        is_set = F.getbit(byte, (F.col("_bit") % 8).cast("int")).eqNullSafe(1)
        probed = df.withColumns(_bitmap_slot(self.on, self.n_bits)).join(
            F.broadcast(self.bitmaps), "_bucket", "left"
        )
        return probed.where(is_set).select(*df.columns), probed.where(~is_set).select(
            *df.columns
        )


def prefilter_by_keys(df: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in the batch without shuffling ``df``. May include false positives."""
    keys = batch.select(*on).distinct()
    if is_broadcastable(keys):
        return df.join(F.broadcast(keys), list(on), "semi")
    candidates, _ = Sieve.of(batch, on).split(df)
    return candidates
