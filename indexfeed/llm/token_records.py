"""Tokenize a corpus into files of length-delimited, checksummed records, with an index for random access.

Each record holds one document::

    length: 8 bytes | masked CRC of length: 4 bytes | token ids: length bytes | masked CRC of token ids: 4 bytes

Integers are little-endian. Token ids take two bytes, or four if the vocabulary requires it. The checksum is
CRC-32, masked (rotated and offset) so that data with embedded checksums does not validate by accident.

``<path>/records`` contains the record files, whose names sort in ``doc_id`` order. ``<path>/index`` is a Parquet
table of record locations. It is written last, so readers never see an incomplete dataset.
"""

import os
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.llm.arrays import iter_batch_slices, list_array, lengths_to_offsets
from indexfeed.llm.frames import estimate_group_count, long_array_literal
from indexfeed.llm.texts import flatten_bytes, iter_text_slices, encode_utf8
from indexfeed.storage import Folder, staged

_HEADER_BYTES, _FOOTER_BYTES = 12, 4
_CRC_MASK_DELTA = 0xA282EAD8
_MAX_SLICE_BYTES = 4 << 20
# Maximum number of words in each task's token id cache.
_WORD_CACHE_SIZE = 700_000
# A word of these letters with optional trailing punctuation is encoded as its lowercased stem, then the punctuation.
_LETTERS = string.ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_PUNCTUATION = ".,!?;:#$%&*"
_PROBE_TEXT = "A  Few wörds, Unbelievably tokenized!? it's 12.\n(end)."
_RECORD_LOCATION_SCHEMA = (
    "file int, offset long, n_tokens long, id_bytes int, start long"
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = 64 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write roughly one file per ``file_bytes`` of text.

    ``path`` must be new and on a filesystem accessible to Arrow on the executors. ``by_word`` encodes each
    distinct word once per task, which is several times faster. It requires a tokenizer that lowercases, drops
    whitespace and splits letters from punctuation, and raises ``ValueError`` if a probe text shows otherwise.

    A null or empty text produces only the end id. Rows with a null ``doc_id`` come first. Rows with a duplicate
    ``doc_id`` each get a record, ordered by text hash. Long texts are never split, so their tokens must fit in task
    memory. Empty input produces no record files and an empty index. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    with open(tokenizer_file, encoding="utf-8") as stream:
        definition = stream.read()
    probe = pa.array([_PROBE_TEXT.encode()])
    if (
        by_word
        and len(
            {
                _Encoder(definition, end_id, use_cache).payloads(probe)[0]
                for use_cache in (True, False)
            }
        )
        > 1
    ):
        raise ValueError(f"{tokenizer_file} cannot encode word by word")
    (records_dir := folder / "records").create()
    texts = docs.select("doc_id", encode_utf8().alias("text")).withColumn(
        "tie", F.xxhash64("text")
    )
    num_files = estimate_group_count(
        spark, texts.agg(F.sum(F.length("text"))).first()[0] or 0, file_bytes
    )
    sorted_texts = (
        texts.repartitionByRange(num_files, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    write = partial(
        _write_file,
        folder=records_dir.arrow_uri,
        definition=definition,
        end_id=end_id,
        by_word=by_word,
    )
    with staged(
        sorted_texts.mapInArrow(
            write, f"doc_id {dict(texts.dtypes)['doc_id']}, {_RECORD_LOCATION_SCHEMA}"
        )
    ) as locations:
        token_counts = dict(locations.groupBy("file").agg(F.sum("n_tokens")).collect())
        base_offsets = lengths_to_offsets(
            [
                token_counts.get(file_id, 0)
                for file_id in range(max(token_counts, default=0) + 1)
            ]
        )
        locations.withColumn(
            "start", F.col("start") + long_array_literal(base_offsets)[F.col("file")]
        ).write.parquet((folder / "index").uri)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, byte ``offset``, ``n_tokens`` and global token offset ``start``."""
    return spark.read.parquet((Folder(spark, path) / "index").uri)


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Read the token ``ids`` for the given index rows, verifying checksums and preserving row order.

    Returns ``doc_id``, ``start`` and ``ids``. Contiguous records are fetched in a single read.
    """
    schema = f"doc_id {dict(index.dtypes)['doc_id']}, start long, ids array<int>"
    return map_records(index, path, lambda records: records, schema)


def map_records(
    index: DataFrame,
    path: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to :func:`read_records` batches in the worker that reads them, to avoid transferring token ids."""
    folder = (Folder(index.sparkSession, path) / "records").arrow_uri
    return index.mapInArrow(
        lambda rows: map(func, _fetch_records(rows, folder)), schema
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a pseudorandom order determined by ``seed``. Only the index is shuffled, not the tokens."""
    return read_records(
        read_index(spark, path).orderBy(F.xxhash64(F.lit(seed), "start"), "start"), path
    )


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [
            length,
            struct.pack("<I", masked_crc(length)),
            payload,
            struct.pack("<I", masked_crc(payload)),
        ]
    )


def iter_record_payloads(data: bytes) -> Iterator[bytes]:
    """Yield the payloads of consecutive records. This can read a whole file without its index."""
    offset = 0
    while offset < len(data):
        if offset + _HEADER_BYTES > len(data):
            raise CorruptRecordError("a record ends inside its header")
        length, checksum = struct.unpack_from("<QI", data, offset)
        end = offset + _HEADER_BYTES + length
        if checksum != masked_crc(
            data[offset : offset + 8]
        ) or end + _FOOTER_BYTES > len(data):
            raise CorruptRecordError("a record's length is damaged")
        payload = data[offset + _HEADER_BYTES : end]
        if struct.unpack_from("<I", data, end)[0] != masked_crc(payload):
            raise CorruptRecordError("a record's ids are damaged")
        yield payload
        offset = end + _FOOTER_BYTES


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF


def file_name(file_id: int) -> str:
    return f"part-{file_id:07d}.rec"


class _Encoder:
    """Encodes texts as packed token ids."""

    def __init__(self, definition: str, end_id: int, by_word: bool) -> None:
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = end_id.to_bytes(self.id_bytes, "little")

    def payloads(self, texts: pa.Array) -> list[bytes]:
        encoded = (
            self._encode_words(texts)
            if self._by_word
            else self._encode(texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        encoded: list[bytes] = []
        for text_slice in iter_batch_slices(
            np.array([len(text) + 32 for text in texts]), 1 << 16
        ):
            decoded = [text.decode(errors="replace") for text in texts[text_slice]]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    decoded, add_special_tokens=False
                )
            ]
            data = np.fromiter(chain.from_iterable(ids), f"<u{self.id_bytes}").tobytes()
            encoded += _split_at_offsets(
                data,
                self.id_bytes * lengths_to_offsets([len(text_ids) for text_ids in ids]),
            )
        return encoded

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, _PUNCTUATION)
        is_alphabetic = pc.equal(pc.ascii_trim(stems, _LETTERS), "")
        base_words = pc.if_else(is_alphabetic, pc.ascii_lower(stems), words.dictionary)
        punctuation = pc.if_else(
            is_alphabetic, pc.ascii_ltrim(words.dictionary, _LETTERS), ""
        )
        ids = pc.binary_join_element_wise(
            self._recalled(base_words), self._recalled(punctuation), b""
        )
        data, offsets = flatten_bytes(ids.take(words.indices))
        return _split_at_offsets(
            data,
            offsets[lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())],
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids in the cache, encoding any misses.

        Words containing only a-z need no preprocessing and are passed directly to the tokenizer's model.
        """
        dict_encoded = words.view(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        ids = list(map(self._known.get, unique_words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        non_alpha_misses = [i for i in cache_misses if not unique_words[i].isalpha()]
        for i, word_ids in zip(
            non_alpha_misses,
            self._encode([unique_words[i] for i in non_alpha_misses]),
            strict=True,
        ):
            ids[i] = word_ids
        tokenize = self._tokenizer.model.tokenize
        id_format = "H" if self.id_bytes == 2 else "I"
        for i in cache_misses:
            if ids[i] is None:
                word_ids = [token.id for token in tokenize(unique_words[i].decode())]
                ids[i] = struct.pack(f"<{len(word_ids)}{id_format}", *word_ids)
            self._known[unique_words[i]] = ids[i]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> list[bytes]:
    bounds = offsets.tolist()
    return [data[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]


def _write_file(
    rows: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it. Every task attempt writes identical bytes."""
    if (first_batch := next(rows, None)) is None:
        return
    encoder = _Encoder(definition, end_id, by_word)
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    file_id = TaskContext.get().partitionId()
    temp_path = f"{root}/.{file_name(file_id)}.{uuid.uuid4().hex}"
    byte_offset = token_offset = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], rows):
            for text_slice in iter_text_slices(batch["text"], _MAX_SLICE_BYTES):
                payloads = encoder.payloads(batch["text"][text_slice])
                stream.write(b"".join(map(frame, payloads)))
                sizes = np.array([len(payload) for payload in payloads], np.int64)
                byte_offsets = byte_offset + lengths_to_offsets(
                    sizes + _HEADER_BYTES + _FOOTER_BYTES
                )
                token_offsets = token_offset + lengths_to_offsets(
                    sizes // encoder.id_bytes
                )
                byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][text_slice],
                        "file": np.full(len(sizes), file_id, np.int32),
                        "offset": byte_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "id_bytes": np.full(len(sizes), encoder.id_bytes, np.int32),
                        "start": token_offsets[:-1],
                    }
                )
    fs.move(temp_path, f"{root}/{file_name(file_id)}")


def _fetch_records(
    rows: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    for batch in rows:
        record_sizes = (
            batch["n_tokens"].to_numpy() * batch["id_bytes"].to_numpy()
            + _HEADER_BYTES
            + _FOOTER_BYTES
        )
        for batch_slice in iter_batch_slices(record_sizes, _MAX_SLICE_BYTES):
            index_rows = batch[batch_slice]
            sizes = record_sizes[batch_slice]
            file_ids = index_rows["file"].to_numpy()
            offsets = index_rows["offset"].to_numpy()
            is_run_start = np.append(
                True,
                (file_ids[1:] != file_ids[:-1])
                | (offsets[1:] != (offsets + sizes)[:-1]),
            )
            run_starts = np.flatnonzero(is_run_start)
            payloads: list[bytes] = []
            for run_start, length in zip(
                run_starts, np.add.reduceat(sizes, run_starts), strict=True
            ):
                with fs.open_input_file(
                    f"{root}/{file_name(file_ids[run_start])}"
                ) as stream:
                    payloads += iter_record_payloads(
                        stream.read_at(length, offsets[run_start])
                    )
            id_bytes = index_rows["id_bytes"][0].as_py()
            token_counts = np.array(
                [len(payload) // id_bytes for payload in payloads], np.int64
            )
            if not np.array_equal(token_counts, index_rows["n_tokens"].to_numpy()):
                raise CorruptRecordError(
                    "the records are not those that the index lists"
                )
            ids = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": index_rows["doc_id"],
                    "start": index_rows["start"],
                    "ids": list_array(token_counts, ids),
                }
            )
