import numpy as np
import pytest

from hearthcast.llm import postings
from hearthcast.llm.arrays import mix64
from hearthcast.llm.postings import Postings, find_shared_postings
from tests.support import assert_rows

N_OWNERS, N_KEYS = 300, 100


@pytest.mark.parametrize(
    "max_direct_buckets, postings_per_row",
    [(100, 1), (99, 50)],
    ids=["direct", "relayed"],
)
def test_finds_shared_keys_when_bucket_count_equals_chunk_size(
    spark, monkeypatch, max_direct_buckets, postings_per_row
):
    packed_row_counts = []
    original_by_bucket = postings._by_bucket

    def by_bucket_spy(*args):
        packed_df = original_by_bucket(*args)
        packed_row_counts.append(packed_df.count())
        return packed_df

    def generate_postings(batches):
        """Yield postings per owner: the first key is shared by all owners, the second by an adjacent pair, and the rest are unique."""
        for owner in (owner for batch in batches for owner in batch["id"].to_pylist()):
            keys = np.append(
                [1, 2 + owner // 2], 1_000 * (owner + 1) + np.arange(N_KEYS - 2)
            )
            yield Postings(mix64(keys), np.full(N_KEYS, owner), np.arange(N_KEYS))

    overrides = {
        "POSTINGS_PER_BUCKET": N_OWNERS,
        "MAX_DIRECT_BUCKETS": max_direct_buckets,
        "_by_bucket": by_bucket_spy,
    }
    for name, value in (
        overrides | {"PROBE_FRACTION": 1.0, "HOT_KEY_POSTINGS": 10}
    ).items():
        monkeypatch.setattr(postings, name, value)
    shared_df = find_shared_postings(
        spark.range(N_OWNERS), generate_postings, N_OWNERS * N_KEYS
    )

    expected = [
        row
        for owner in range(N_OWNERS)
        for row in ((owner, 0, N_OWNERS, 0), (owner, 1, 2, owner // 2 * 2))
    ]
    assert_rows(shared_df.select("owner", "value", "holders", "leader"), expected)
    assert packed_row_counts[0] * postings_per_row <= N_OWNERS * N_KEYS
