"""Select documents by id without shuffling the text of the whole corpus.

The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. A
document whose bit is unset cannot match and skips the shuffle. The remaining candidates go through
an exact join, so false positives affect performance but not correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum bitmap size, in 64-bit words.
BITMAP_WORDS = 1 << 20


def join_on_doc_id(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the inner join of ``docs`` and ``listed`` on ``doc_id``."""
    candidates, _ = _prefilter_docs(docs, listed)
    return candidates.join(listed, "doc_id")


def anti_join_on_doc_id(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``listed``."""
    candidates, unmatched = _prefilter_docs(docs, listed)
    # Use an outer join because Catalyst would push an anti join below the bitmap filter.
    joined = candidates.join(
        listed.select("doc_id", lit(True).alias("_listed")), "doc_id", "left"
    )
    return unmatched.union(joined.filter("_listed IS NULL").select(docs.columns))


def _prefilter_docs(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidate matches for ``listed`` and definite non-matches."""
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftright(id_hash, 6), lit(BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = listed.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = docs.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).select(docs.columns), joined.filter(~is_set).select(
        docs.columns
    )
