"""Compute corpus-wide occurrence counts for the hashes in each chunk of a corpus.

Each chunk sends its distinct hashes and their partial counts to the aggregating nodes, and receives the totals in the
same order. Even a hot key found in a third of the corpus costs only one entry per chunk, and no document ids are
shuffled.

With an all-to-all exchange, the number of messages would grow quadratically with the corpus while each shrank to a few
bytes, so each node's fan-out is bounded. Intermediate nodes merge and forward their requests, with each hop resolving
one more digit of the destination address. The totals return along the same route.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from indexfeed.llm.arrays import lengths_to_offsets, mark_run_starts
from indexfeed.llm.frames import settle
from indexfeed.llm.texts import flatten_bytes
from indexfeed.storage import release

#: Maximum number of messages a node sends or receives in one hop.
MAX_FAN_OUT = 1_024
#: Totals saturate at this value.
MAX_COUNT = np.iinfo(np.uint16).max
REQUEST_SCHEMA = "sender long, receiver long, codes binary, counts binary"

_REPLY_SCHEMA = "sender long, receiver long, counts binary"
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class Tally:
    """A multi-hop count exchange between ``fan ** hops`` chunks, numbered from 0."""

    fan: int
    hops: int

    @classmethod
    def between(cls, num_chunks: int) -> "Tally":
        """Create an exchange for at least ``num_chunks`` chunks, minimizing hops first and then fan-out."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_chunks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= num_chunks), hops
        )

    @property
    def chunks(self) -> int:
        return self.fan**self.hops

    def ask(self, chunk_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one chunk's count requests, matching :data:`REQUEST_SCHEMA`."""
        return self._requests(
            chunk_id, *np.unique(self._counters(hashes), return_counts=True), hop=1
        )

    def answer(self, requests: DataFrame, hop: int = 1) -> DataFrame:
        """Return one materialized reply per request, keyed by the request's ``sender``."""
        if hop == self.hops:
            return settle(
                requests.groupBy("receiver").applyInArrow(
                    _aggregate_requests, _REPLY_SCHEMA
                )
            )

        def forward_requests(inbox: pa.Table) -> pa.Table:
            counter_keys, _, counts = _merge_requests(inbox, np.uint64)
            return self._requests(
                inbox["receiver"][0].as_py(), counter_keys, counts, hop + 1
            )

        requests = settle(requests)
        next_hop_replies = self.answer(
            requests.groupBy("receiver").applyInArrow(forward_requests, REQUEST_SCHEMA),
            hop + 1,
        )
        cogrouped = requests.groupBy("receiver").cogroup(
            next_hop_replies.groupBy("sender")
        )
        replies = settle(cogrouped.applyInArrow(_relay_replies, _REPLY_SCHEMA))
        release(requests, next_hop_replies)
        return replies

    def totals(self, hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return the total count of each hash a chunk requested, given the replies to that chunk.

        Hashes that collide on a counter key get the sum of their totals, consistently across chunks.
        """
        return _unpack_sorted_counts(replies)[
            np.unique(self._counters(hashes), return_inverse=True)[1]
        ]

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to counter keys: the aggregating node in the high 32 bits, a node-local code in the low 32."""
        return (hashes >> _HALF_WORD_BITS) * np.uint64(
            self.chunks
        ) >> _HALF_WORD_BITS << _HALF_WORD_BITS | hashes.astype(np.uint32)

    def _requests(
        self, sender: int, counter_keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        """Build one request per receiver.

        A receiver's address takes its first ``hop`` digits from the counter's node and the rest from the sender.
        """
        stride = self.fan ** (self.hops - hop)
        receivers = (counter_keys >> _HALF_WORD_BITS).view(
            np.int64
        ) // stride * stride + sender % stride
        run_starts = np.flatnonzero(mark_run_starts(receivers))
        offsets = np.append(run_starts, len(receivers))
        return pa.table(
            {
                "sender": np.full(len(run_starts), sender),
                "receiver": receivers[run_starts],
                "codes": _pack_binary(
                    (
                        counter_keys.astype(np.uint32)
                        if hop == self.hops
                        else counter_keys
                    ),
                    offsets,
                ),
                "counts": _pack_binary(_clip_counts(counts), offsets),
            }
        )


def _merge_requests(
    inbox: pa.Table, kind: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct codes across all requests, each entry's index into them, and the summed count per code."""
    codes, inverse_indices = np.unique(
        _unpack_binary(inbox["codes"], kind), return_inverse=True
    )
    return (
        codes,
        inverse_indices,
        np.bincount(inverse_indices, _unpack_binary(inbox["counts"], np.uint16)),
    )


def _aggregate_requests(inbox: pa.Table) -> pa.Table:
    _, inverse_indices, totals = _merge_requests(inbox, np.uint32)
    return _build_replies(inbox, _clip_counts(totals)[inverse_indices])


def _relay_replies(inbox: pa.Table, onward: pa.Table) -> pa.Table:
    return _build_replies(
        inbox, _unpack_sorted_counts(onward)[_merge_requests(inbox, np.uint64)[1]]
    )


def _build_replies(inbox: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(inbox["counts"]).to_numpy() // totals.itemsize
    )
    return inbox.select(["sender", "receiver"]).append_column(
        "counts", _pack_binary(totals, offsets)
    )


def _unpack_sorted_counts(replies: pa.Table) -> np.ndarray:
    return _unpack_binary(replies.sort_by("receiver")["counts"], np.uint16)


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype(np.uint16)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(
        flatten_bytes(column.combine_chunks())[0] if len(column) else b"", kind
    )
