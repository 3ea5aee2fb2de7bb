"""Test that MinHash fingerprints give unbiased estimates of shingle-set Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm.fingerprints import MinHash, fingerprint_documents
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import physical_plan


def _make_words(series_id: int, start: int, end: int) -> str:
    return " ".join(f"w{series_id}.{i}" for i in range(start, end))


def test_minhash_steps_match_python_reference(documents):
    scheme = MinHash(bins=32, bits=2)
    hashes = scheme.shingle_hashes(F.col("text"))
    minima = scheme.bin_minima(hashes)
    step_cols = (
        hashes,
        minima,
        scheme.densify(minima),
        scheme.fingerprint(F.col("text")),
    )
    sizes = [0, 3, 5, 9, 40, 900]
    docs = documents([_make_words(0, 0, size) for size in sizes])
    rows = sorted(docs.select("doc_id", *step_cols).collect())
    for size, (_, hashes, minima, dense, fingerprint) in zip(sizes, rows):
        assert len(set(hashes)) == max(size - 4, 1)
        bins = [
            [value for value in hashes if value >> 57 == bin_id] for bin_id in range(32)
        ]
        assert minima == [min(values, default=None) for values in bins]
        assert len(set(dense) - {None}) == 32
        assert all(bin_min in (None, value) for bin_min, value in zip(minima, dense))
        assert f"{int(fingerprint, 16):064b}" == "".join(
            f"{value % 4:02b}" for value in dense
        )


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=256, bits=1)])
@pytest.mark.parametrize("size, shift", [(10, 2), (60, 30), (60, 60), (800, 90)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(table, scheme, size, shift):
    rows = [
        (_make_words(n, 0, size + 4), _make_words(n, shift, shift + size + 4))
        for n in range(400)
    ]
    similarity = scheme.likeness(*[scheme.fingerprint(F.col(name)) for name in "ab"])
    estimates = np.array(table("a string, b string", rows).select(similarity).collect())
    assert estimates.mean() == pytest.approx((size - shift) / (size + shift), abs=0.035)
    assert estimates.min() >= 0 and estimates.max() <= 1 and estimates.std() < 0.15


def test_fingerprints_ignore_case_and_whitespace(documents):
    texts = [*EDGE_CASE_TEXTS, "TWICE the\tsame  row\n"]
    result = fingerprint_documents(documents(texts))
    fingerprints = [row.fingerprint for row in sorted(result.collect())]
    assert {len(fingerprint) for fingerprint in fingerprints} == {128}
    assert (
        len(set(fingerprints[:4])) == 1
        and fingerprints[5] == fingerprints[6] == fingerprints[-1]
    )
    assert len(set(fingerprints)) == len(texts) - 5


def test_similarity_matches_known_values(table):
    # Unrelated fingerprints differ in 30 of 32 bins on average, so 15 mismatches score 0.5.
    cases = {"0" * 32: 1.0, "0" * 17 + "8" * 15: 0.5, "f" * 32: 0.0, None: None}
    similarity = MinHash(bins=32).likeness(F.lit("0" * 32), F.col("other"))
    assert (
        dict(table("other string", zip(cases)).select("other", similarity).collect())
        == cases
    )


def test_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = physical_plan(fingerprint_documents(docs))
    assert "Python" not in plan and "Exchange" not in plan
