"""Scan-time filters that avoid shuffling rows a later join on a large key set would discard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.scratch import materialize

# One byte per key gives a false positive rate of about 4%. The filter is capped at 4 MB, beyond
# which the false positive rate increases.
_KEYS_PER_WORD = 8
_MAX_WORDS = 1 << 19


def bloom_filter_condition(rows: DataFrame, keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches all ``rows`` whose key is in ``keys``.

    Each key sets three bits in one word. False positives are possible, so follow it with an exact
    join or aggregation. The predicate is never null and treats null as a regular key. ``keys`` is
    read twice, and its column names must match those in ``rows``.
    """
    types = dict(rows.dtypes)
    keys = keys.select(
        *(F.col(name).try_cast(types[name]).alias(name) for name in keys.columns)
    )
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"int(pmod({hash_sql} >> 18, {n_words}))")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    zero_words = keys.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(keys.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bloom_filter = materialize(
        words.selectExpr("sort_array(collect_list(struct(*))).bits AS words")
    )
    return F.get(bloom_filter.scalar(), word_index).bitwiseAND(bitmask) == bitmask
