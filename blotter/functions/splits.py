"""Deterministic train/test assignment and label encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import presets


def hash_split_is_train(key: Column, seed: int = presets.SPLIT_SEED,
                        train_tenths: int = presets.TRAIN_FRACTION_TENTHS) -> Column:
    """True for training rows: first 7 hex digits of md5('<seed>:<key>') modulo 10 below ``train_tenths``.

    The side depends on the key only, so it is the same for any partitioning
    or row order, and every row of one key lands on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 7), 16, 10).cast("bigint") % 10
    return bucket < train_tenths


def flag_to_label(flag: Column) -> Column:
    """1 when the flag is true; 0 when it is false or null."""
    return F.coalesce(flag.cast("int"), F.lit(0))


HASH_SPLIT_SQL = "(CAST(('0x' || substr(md5('42:' || CAST({k} AS VARCHAR)), 1, 7)) AS BIGINT) % 10 < 8)"
