"""What a load moves: large feeds take another way to the same result, and hashes do not travel with the records."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.hashing import packed_hash, unpacked_hash


def test_hashes_are_packed_without_loss(spark):
    texts = ["ab" * 32, "AB" * 32, "ab", "abc", "not hexadecimal", "", None]
    packed = spark.createDataFrame([(t,) for t in texts], "h string").select("h", packed_hash(F.col("h")).alias("p"))
    rows = packed.select("h", "p", unpacked_hash(F.col("p")).alias("back")).collect()
    assert [r.back for r in rows] == texts and len(rows[0].p) == 33
    assert len({bytes(r.p) for r in rows if r.h is not None}) == len(texts) - 1
