from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from indexfeed.llm import tally as tally_module
from indexfeed.llm.tally import MAX_FAN_OUT, MAX_COUNT, REQUEST_SCHEMA, Tally
from indexfeed.storage import materialize, scratch_scope


@pytest.mark.parametrize(
    "chunks", [1, 2, MAX_FAN_OUT, MAX_FAN_OUT + 1, 125_000, 12_500_000]
)
def test_fan_out_and_chunk_overhead_are_bounded(chunks):
    tally = Tally.between(chunks)
    assert tally.fan <= MAX_FAN_OUT and tally.hops <= 3
    assert chunks <= tally.chunks <= 1.1 * chunks


@pytest.mark.parametrize("tally", [Tally(27, 1), Tally(3, 3)])
def test_totals_are_exact_and_messages_per_hop_are_bounded(spark, monkeypatch, tally):
    message_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        message_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(tally_module, "settle", materialize_and_count)
    rng = np.random.default_rng(1)
    hash_pool = rng.integers(0, 2**64, 3_000, np.uint64)
    chunks = [rng.choice(hash_pool, 500) for _ in range(tally.chunks - 4)]
    chunks += [
        hash_pool[:0],
        hash_pool[5:6],
        np.repeat(hash_pool[:1], 40_000),
        np.repeat(hash_pool[:2], 70_000),
    ]
    requests = pa.concat_tables(
        tally.ask(chunk_id, hashes) for chunk_id, hashes in enumerate(chunks)
    )
    with scratch_scope():
        responses = tally.answer(
            spark.createDataFrame(requests.combine_chunks(), REQUEST_SCHEMA)
        ).toArrow()
    expected = Counter(np.concatenate(chunks).tolist())
    for chunk_id, hashes in enumerate(chunks):
        totals = tally.totals(hashes, responses.filter(pc.field("sender") == chunk_id))
        assert totals.tolist() == [
            min(expected[hash_value], MAX_COUNT) for hash_value in hashes.tolist()
        ]
    assert len(message_counts) == 2 * tally.hops - 1
    assert max(message_counts) <= tally.chunks * tally.fan
