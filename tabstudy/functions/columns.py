"""Column expressions: durations, hash-based splits, missing-value tests, text folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fraction of 2^32 below which a hashed id goes to the training side: 75%.
TRAIN_THRESHOLD = 3221225472
SPLIT_SEED = 42


def epoch_seconds(df: DataFrame, name: str) -> Column:
    """Whole seconds since the epoch, cutting any fraction off first.

    A zone-less timestamp is read as wall-clock time, so no zone or daylight-saving
    shift applies; a zoned timestamp uses its instant.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        day = F.date_diff(F.to_date(name), F.lit("1970-01-01").cast("date"))
        return ((day * 24 + F.hour(name)) * 60 + F.minute(name)).cast("long") * 60 + F.second(name)
    return F.unix_seconds(F.col(name).cast("timestamp"))


def duration_minutes(df: DataFrame, start: str = "Start_Time", end: str = "End_Time") -> Column:
    """Minutes from start to end, each cut to whole seconds; negative kept, null propagates."""
    return ((epoch_seconds(df, end) - epoch_seconds(df, start)) / F.lit(60.0)).cast("double")


def hash_u32(text: Column) -> Column:
    """The first eight hex digits of the MD5 of ``text`` read as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_side(id_col: Column, seed: int = SPLIT_SEED, threshold: int = TRAIN_THRESHOLD,
               validation_threshold: int | None = None) -> Column:
    """'train' or 'test' from a hash of seed and id alone, so it ignores partitioning.

    With ``validation_threshold`` (above ``threshold``), hashes between the two go to a
    'validation' side, so a search can pick its winner on rows it does not report on.
    """
    key = F.concat(F.lit(f"{seed}:"), id_col)
    h = hash_u32(key)
    side = F.when(h < F.lit(threshold), F.lit("train"))
    if validation_threshold is not None:
        side = side.when(h < F.lit(validation_threshold), F.lit("validation"))
    return side.otherwise(F.lit("test"))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_present(df: DataFrame, names: list[str]) -> Column:
    """True when none of the named columns is null or NaN."""
    cond = F.lit(True)
    for name in names:
        cond = cond & ~is_missing(df, name)
    return cond


def fold_text(col: Column) -> Column:
    """Trim outer white space, collapse inner runs of it to one space, and lower-case."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
