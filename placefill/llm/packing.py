"""Pack tokenised documents into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full windows plus a remainder (Ding et al., "Fewer
truncations improve language modeling", 2024). The pieces are sharded, and the shards are packed in parallel::

    build_sequences(place(tokenize_and_split(docs, tokenizer_path)))  # documents in any order
    build_sequences(pack_in_order(docs, tokenizer_path))              # documents already shuffled or mixed
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from placefill.llm import numerics, rows
from placefill.llm.tokenizing import Encoder
from placefill.operators.lookup import Lookup
from placefill.sources.scratch import materialize_measured

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
PIECES_PER_SHARD = 16_384

_TOKEN_DTYPE = np.dtype("<u4")
_PACKING_ORDER = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
]
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"

_Batches = Iterator[pa.RecordBatch]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split it into ``doc_id, start, length, doc_tokens, ids`` pieces.

    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian 32-bit integers. A null
    or empty text yields only the EOS token. Rows are split independently, including duplicates and null ids.
    Columns other than ``doc_id`` and ``text`` are ignored. The tokenizer file is only needed on the driver.
    """
    return _map_texts(
        docs, _make_splitter(tokenizer_path, window, eos_id), _PIECE_SCHEMA
    )


def place(
    pieces_df: DataFrame,
    window: int = CONTEXT_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece from :func:`tokenize_and_split` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the corpus's length
    distribution. Ties in length are broken by id and start for determinism. Only hot keys, whose duplicates would
    skew a shard, are salted by row position. Columns other than ``doc_id, start, length`` are passed through, and
    the two new columns overwrite any with the same name. Empty input produces an empty result.
    """
    keyed_df = rows.wrap_rows(
        pieces_df,
        key=xxhash64("doc_id", "start"),
        position=monotonically_increasing_id(),
    )
    materialized_df, metrics = materialize_measured(
        keyed_df, pieces=count("*"), longest=F.max("row.length")
    )
    if (metrics["longest"] or 0) > window:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens does not fit a window of {window}"
        )
    num_shards = max(1, math.ceil(metrics["pieces"] / shard_pieces))
    hot_keys = Lookup.build(
        materialized_df.groupBy("key").count().filter(col("count") > shard_pieces / 16),
        "key",
    )
    salt = when(col("crowding"), col("position"))
    sharded_df = hot_keys.flag(materialized_df, "crowding").select(
        "row", pmod(xxhash64("key", salt), num_shards).alias("shard")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        bin_ids, offsets = _best_fit_decreasing(
            pa.Table.from_struct_array(shard["row"]), window
        )
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = StructType(
        [
            sharded_df.schema["row"],
            *(StructField(name, LongType()) for name in ("sequence_id", "offset")),
        ]
    )
    return rows.unwrap_rows(
        sharded_df.groupBy("shard").applyInArrow(pack_shard, schema),
        struct("sequence_id", "offset"),
    )


def pack_in_order(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Like :func:`tokenize_and_split` then :func:`place`, but in one pass without materializing or shuffling tokens.

    Each shard holds consecutive documents from one partition, so it preserves the source mix of the input order.
    Input sorted by length packs poorly. Nulls, empty texts and duplicates behave as in :func:`tokenize_and_split`.
    """
    split_batches = _make_splitter(tokenizer_path, window, eos_id)

    def pack_partition(batches: _Batches) -> _Batches:
        num_bins = 0
        for shard in _runs(split_batches(batches), shard_pieces):
            bin_ids, offsets = _best_fit_decreasing(shard, window)
            placed_shard = shard.append_column(
                "sequence_id", [num_bins + bin_ids]
            ).append_column("offset", [offsets])
            yield from placed_shard.to_batches()
            num_bins += bin_ids.max() + 1

    placed_df = _map_texts(
        docs, pack_partition, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )
    partition_base_id = shiftleft(spark_partition_id().cast("bigint"), 32)
    return placed_df.withColumn("sequence_id", partition_base_id + col("sequence_id"))


def build_sequences(
    placed_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build training sequences as ``sequence_id, n_tokens, offsets, ids``, with offsets for the attention mask.

    ``ids`` is padded to ``window`` tokens unless the unpadded length is a power of two.
    """
    grouped_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(
        token_ids,
        window * _TOKEN_DTYPE.itemsize,
        lit(pad_id.to_bytes(_TOKEN_DTYPE.itemsize, "little")),
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )


def best_fit(lengths: Sequence[int], window: int) -> tuple[list[int], list[int]]:
    """Pack the lengths in order into bins of size ``window`` using best fit, and return the bin ids and offsets."""
    open_bins = _CapacitySegmentTree(window)
    num_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        capacity = open_bins.tightest(length)
        if capacity:
            bin_id = open_bins.take(capacity)
        else:
            bin_id = num_bins
            capacity = window
            num_bins = num_bins + 1
        bin_ids.append(bin_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_bins.put(bin_id, capacity - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows = [[] for _ in range(window)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity among open bins that fit ``length``, or 0 if none does."""
        if self._largest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def put(self, bin_id: int, capacity: int) -> None:
        self._windows[capacity].append(bin_id)
        self._refresh(capacity)

    def take(self, capacity: int) -> int:
        bin_id = self._windows[capacity].pop()
        self._refresh(capacity)
        return bin_id

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._windows[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def _best_fit_decreasing(shard: pa.Table, window: int) -> np.ndarray:
    """Pack the pieces longest first, and return their bin ids and offsets in input order."""
    order = pc.sort_indices(shard, _PACKING_ORDER)
    return np.array(best_fit(shard["length"].take(order).to_pylist(), window))[
        :, np.argsort(order)
    ]


def _runs(batches: _Batches, size: int) -> Iterator[pa.Table]:
    """Rebatch the input into consecutive tables of ``size`` rows; the last may be smaller."""
    buffer = None
    for table in map(pa.table, batches):
        buffer = pa.concat_tables([buffer, table]) if buffer else table
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _map_texts(
    docs: DataFrame, function: Callable[[_Batches], _Batches], fields_ddl: str
) -> DataFrame:
    texts_df = docs.select("doc_id", "text")
    return texts_df.mapInArrow(
        function, f"doc_id {texts_df.schema[0].dataType.simpleString()}, {fields_ddl}"
    )


def _make_splitter(
    tokenizer_path: str, window: int, eos_id: int
) -> Callable[[_Batches], _Batches]:
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_definition = file.read()

    def split_batches(batches: _Batches) -> _Batches:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            row_offset = 0
            for texts in numerics.iter_text_chunks(batch["text"]):
                token_ids, token_counts = encoder.encode(texts)
                ids_with_eos = np.insert(
                    token_ids, np.cumsum(token_counts), eos_id
                ).astype(_TOKEN_DTYPE, copy=False)
                yield _windows(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    token_counts + 1,
                    window,
                )
                row_offset += len(texts)

    return split_batches


def _windows(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Split the concatenated ``token_ids`` into per-document pieces of at most ``window`` tokens."""
    piece_counts = -(-token_counts // window)
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    start = numerics.concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
    length = np.minimum(window, token_counts[doc_index] - start)
    buffers = [
        None,
        pa.py_buffer(numerics.lengths_to_offsets(length) * _TOKEN_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(length), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_index],
            "ids": token_bytes,
        }
    )
