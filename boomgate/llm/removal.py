"""Remove documents from a corpus by key while shuffling almost none of the text.

A plain anti join shuffles the whole corpus once the key list is too large to broadcast. Here a size-bounded Bloom
filter lets most rows bypass the join. Its false positives are identified from keys alone, and only those rows are
recovered by an exact join. A saturated filter matches more rows, at worst all of them, but never changes the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boomgate.llm.bitfilter import BloomFilterTable
from boomgate.operators.skew import prefilter_by_keys
from boomgate.storage.scratch import Scratch


def drop_rows_by_key(
    docs: DataFrame,
    key: Column,
    present: DataFrame,
    leaving: DataFrame,
    *,
    one_per_key: bool = False
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``leaving``, with all their columns. ``docs`` is scanned twice.

    ``present`` has the key of each row of ``docs``, and ``leaving`` the keys to drop, both in a single ``key`` column.
    Keys are structs, so null fields compare equal. Rows are deduplicated by key only if ``one_per_key`` is set.
    """
    scratch = Scratch(docs.sparkSession)
    key_hash = F.xxhash64("key")
    with Scratch(docs.sparkSession) as temp_scratch:
        filter_keys_df = leaving = temp_scratch.materialize(leaving)
        if one_per_key:
            duplicate_keys_df = present.groupBy("key").count().filter("count > 1")
            filter_keys_df = leaving.union(
                temp_scratch.materialize(duplicate_keys_df.select("key"))
            )
        bloom_filter = BloomFilterTable(filter_keys_df.select(key_hash), scratch)
        candidate_keys_df = (
            bloom_filter.with_passes(present, key_hash).filter("passes").select("key")
        )
        retained_keys_df = scratch.materialize(
            candidate_keys_df.distinct().join(leaving, "key", "anti")
        )

    # Use explode so the key is computed once. Spark would otherwise inline it into every term of the filter.
    keyed_df = docs.select(
        F.struct("*").alias("document"), F.explode(F.array(key)).alias("key")
    )
    probed_df = bloom_filter.with_passes(keyed_df, key_hash)
    recovered_df = prefilter_by_keys(probed_df.filter("passes"), retained_keys_df).join(
        retained_keys_df, "key", "semi"
    )
    if one_per_key:
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        recovered_df = recovered_df.withColumn("copy", row_number).filter("copy = 1")
    return (
        probed_df.filter("NOT passes")
        .select("document.*")
        .union(recovered_df.select("document.*"))
    )
