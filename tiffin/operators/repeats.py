"""Detect keys that were already delivered in an earlier folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.model.fields import FOLDER_HOUR
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.validation import is_clean, reject_rows
from tiffin.session import materialize

REPEATED = "repeated"

# Maximum number of key hashes to broadcast, at 8 bytes each.
MOST_BROADCAST_ROWS = 2_000_000


def prefilter_by_keys(
    history: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter an unbucketed history to the keys in a delivery. Hash collisions may let extra keys through.

    An outer or anti join from the delivery would shuffle the entire history. This only scans it, unless
    the delivery's row count exceeds the broadcast limit. The choice cannot be left to adaptive query
    execution, which would start shuffling the history before it knew the delivery's size.
    """
    if rows.count() > MOST_BROADCAST_ROWS:
        return lookup(history, rows.select(*key).distinct(), key, "left_semi")
    hashes = F.broadcast(rows.select(F.xxhash64(*key).alias("_key_hash")))
    return history.join(hashes, F.xxhash64(*key) == F.col("_key_hash"), "left_semi")


def split_duplicate_candidates(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is guaranteed to be unique and not yet stored, and duplicate candidates.

    Only the candidates need to be shuffled by key, and finding them shuffles only hashes. A hash collision
    just adds a candidate. If there are too many duplicate hashes to broadcast, every row is a candidate.
    """
    key_hash = F.xxhash64(*key)
    hashes = union_all(df.select(key_hash.alias("_key_hash")) for df in (rows, stored))
    duplicate_hashes = materialize(
        hashes.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    if duplicate_hashes.count() > MOST_BROADCAST_ROWS:
        return rows.limit(0), rows
    duplicate_hashes = F.broadcast(duplicate_hashes)
    condition = key_hash == F.col("_key_hash")
    return rows.join(duplicate_hashes, condition, "left_anti"), materialize(
        rows.join(duplicate_hashes, condition, "left_semi")
    )


def reject_redelivered_rows(
    validated: DataFrame, stored: DataFrame, key: Sequence[str], reason: str
) -> DataFrame:
    """Reject clean rows whose key was stored from, or first delivered in, a different folder.

    Also adds `is_new`, which is false for rows that are already stored, so reloading a folder is
    idempotent. A key has at most one clean row per folder but any number of rejected rows, so the
    rejected rows are salted with `seq_no` to avoid skew.
    """
    rows = union_all(
        [validated, stored.select(*key, F.col(FOLDER_HOUR).alias("_stored_from"))]
    )
    key_window = Window.partitionBy(*key, F.when(~is_clean(), F.col("seq_no")))
    stored_from = F.min("_stored_from").over(key_window)
    flagged = rows.withColumns(
        {
            "_is_stored": stored_from.isNotNull(),
            "_repeats": F.col(FOLDER_HOUR)
            != F.coalesce(stored_from, F.min(FOLDER_HOUR).over(key_window)),
        }
    )
    result = reject_rows(
        flagged.filter(F.isnull("_stored_from")), F.col("_repeats"), REPEATED, reason
    )
    return result.select(
        *validated.columns, (is_clean() & ~F.col("_is_stored")).alias("is_new")
    )
