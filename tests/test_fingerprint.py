"""FarmHash Fingerprint64 against the JVM's Guava implementation, and arm stability."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailscope.functions.fingerprint import fingerprint64_values
from retailscope.operators.experiments import arm_of


def _guava(spark, text: str) -> int:
    fn = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    return int(fn.hashBytes(bytearray(text.encode("utf-8"))).asLong())


def test_every_length_matches_guava(spark):
    rng = random.Random(7)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789-_ÇçĞğİıÖöŞşÜü€"
    texts = ["".join(rng.choice(alphabet) for _ in range(n)) for n in range(0, 301)]
    texts += ["".join(rng.choice(alphabet) for _ in range(n)) for n in (17, 17, 64, 65, 128, 129, 1000)]
    ours = fingerprint64_values(texts).tolist()
    assert ours == [_guava(spark, t) for t in texts]


def test_null_stays_null():
    out = fingerprint64_values(["a", None, "b"])
    assert out.isna().tolist() == [False, True, False]


def test_udf_and_arm_parity(spark):
    ids = [f"v{n:016x}" for n in range(200)] + [None]
    df = spark.createDataFrame([(i,) for i in ids], "anonymous_id string")
    rows = df.select("anonymous_id", arm_of("anonymous_id").alias("arm")).collect()
    for r in rows:
        if r.anonymous_id is None:
            assert r.arm is None
        else:
            expected = "control" if _guava(spark, r.anonymous_id) % 2 == 0 else "variant"
            assert r.arm == expected
    # The arm depends only on the id, not on partitioning.
    again = df.repartition(7).select("anonymous_id", arm_of("anonymous_id").alias("arm"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert df.select(F.count("anonymous_id")).first()[0] == 200
