"""Store a corpus as a single stream of token IDs in compressed, random-access files.

A token folder contains:

- ``shards/*.planes``: fixed-size blocks of token IDs, each stored as
  :class:`legwork.llm.planes.PlaneCodec` frames. Only a shard's last block may be shorter, and
  every shard ends on a document boundary.
- ``index``: Parquet with one row per shard: its ``file``, its ``start`` in the stream,
  ``n_tokens``, the offset and plane sizes of its ``chunks``, and the ``doc_ids`` and ``lengths``
  of its documents.
- ``format.json``: the codec and the block size. It is written last and marks the folder complete.

Each task attempt writes its own files, and the index references only files from attempts that
Spark committed, so executor loss and speculative execution cannot corrupt the stream.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    input_file_block_start,
    input_file_name,
    lit,
    lpad,
    monotonically_increasing_id,
    substring,
)

from legwork.errors import LegworkError, MissingInputError
from legwork.llm.batches import (
    Batches,
    to_binary_array,
    slice_by_budget,
    offsets_from_counts,
    release_memory,
    group_offsets,
    iter_text_chunks,
)
from legwork.llm.columns import select_id_and_bytes, get_shuffle_partitions
from legwork.llm.planes import PlaneCodec
from legwork.llm.tokenizing import Encoder
from legwork.operators.ordering import OrderedScan
from legwork.sources.files import Storage
from legwork.sources.task_io import resolve_file_system
from legwork.workspace import materialize_parquet

FORMAT_FILE = "format.json"
INDEX = "index"
SHARDS = "shards"
MAX_SHARD_DOCUMENTS = 1 << 16

_SHARD_SCHEMA = (
    "file string, n_tokens long, chunks array<struct<offset: long, plane_sizes: array<long>>>, "
    "doc_ids array<long>, lengths array<long>"
)
_ENCODE_BATCH_BYTES = 3 << 20
_READ_BATCH_TOKENS = 1 << 20
_RANGE_BOUND_BYTES = 128

EncodedBatch = tuple[list[int | None], np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    order: Sequence[str] | None = ("doc_id",),
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    shard_ids: int = 1 << 25,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the IDs to a new folder at ``path``.

    Documents are sorted by the ``order`` columns, nulls first, with ties broken by text. With
    ``order=None`` they keep the storage order of a single source table, with its files sorted by
    name, and no text is shuffled.

    Every row is written, including duplicates. A null or empty text encodes to just ``end_id``.
    Empty input produces a folder with an empty stream. Shards are capped at roughly ``shard_ids``
    tokens.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession)
    if storage.exists(f"{path}/{INDEX}"):
        raise LegworkError(f"{path} already holds tokens")
    codec = PlaneCodec(max(encoder.highest_id, end_id).bit_length(), plane_bits)
    ordered = (
        _texts_in_storage_order(docs) if order is None else _sort_texts(docs, order)
    )
    write = partial(
        _write_shards,
        folder=storage.qualified(f"{path}/{SHARDS}"),
        encode=partial(_encode_batches, encoder=encoder, end_id=end_id),
        codec=codec,
        block_ids=block_ids,
        shard_ids=shard_ids,
    )
    shards = ordered.mapInArrow(
        partial(_write_per_split, write=write), f"{_SHARD_SCHEMA}, split string"
    )
    shards = materialize_parquet(
        shards.withColumn("place", monotonically_increasing_id()), "shards"
    )
    running_totals = {"shard": lit(1), "start": col("n_tokens")}
    index = OrderedScan([], ["split", "place"], running_totals).in_blocks(shards)
    index.drop("split", "place").write.parquet(f"{path}/{INDEX}")
    metadata = {"codec": asdict(codec), "block_ids": block_ids, "end_id": end_id}
    storage.write_note(f"{path}/{FORMAT_FILE}", metadata)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard index of a token folder."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard long, start long").parquet(
        f"{path}/{INDEX}"
    )


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents overlapping the stream range ``[start, stop)``, or all by default.

    Only the chunks containing those documents are read. Returns ``doc_id``, ``start``,
    ``n_tokens``, ``ids`` as little-endian unsigned 32-bit integers, and the shard's ``file``.
    """
    storage = Storage(spark)
    if (metadata := storage.read_note(f"{path}/{FORMAT_FILE}")) is None:
        raise MissingInputError(f"{path} is no complete token folder")
    stop = np.iinfo(np.int64).max if stop is None else stop
    shards = read_token_index(spark, path).filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    read = partial(
        _read_shards,
        folder=storage.qualified(f"{path}/{SHARDS}"),
        codec=PlaneCodec(**metadata["codec"]),
        block_ids=metadata["block_ids"],
        wanted=(start, stop),
    )
    repartitioned = shards.repartitionById(
        get_shuffle_partitions(spark), col("shard").cast("int")
    )
    return repartitioned.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary, file string"
    )


def _sort_texts(docs: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort texts globally across partitions and assign them all to a single ``split``."""
    sort_keys = {f"key_{i}": name for i, name in enumerate(order)}
    keyed = select_id_and_bytes(
        docs, *(col(name).alias(key) for key, name in sort_keys.items())
    )
    # Partition on a text prefix too, so rows with equal keys (e.g. null IDs) spread across tasks.
    partitioned = keyed.repartitionByRange(
        *sort_keys, substring("text", 1, _RANGE_BOUND_BYTES)
    )
    return (
        partitioned.sortWithinPartitions(*sort_keys, "text")
        .drop(*sort_keys)
        .withColumn("split", lit(""))
    )


def _texts_in_storage_order(docs: DataFrame) -> DataFrame:
    """Tag each text with an input ``split`` key that sorts in the table's storage order."""
    offset = lpad(input_file_block_start().cast("string"), 20, "0")
    return select_id_and_bytes(
        docs, concat_ws(" ", input_file_name(), offset).alias("split")
    )


def _write_per_split(
    batches: Batches, write: Callable[[Batches], Batches]
) -> Iterator[pa.RecordBatch]:
    """Write separate shards for each input split, since Spark packs splits into tasks by size."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            group_offsets(batch["split"].to_numpy(zero_copy_only=False))
        )
    )
    for split, split_batches in groupby(
        slices, lambda batch_slice: batch_slice["split"][0].as_py()
    ):
        for shard in write(split_batches):
            yield shard.append_column("split", pa.array([split]))


def _encode_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[EncodedBatch]:
    for chunk, texts in iter_text_chunks(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(texts)
        yield chunk["doc_id"].to_pylist(), np.diff(offsets) + 1, np.insert(
            ids, offsets[1:], end_id
        )


def _write_shards(
    batches: Batches,
    folder: str,
    encode,
    codec: PlaneCodec,
    block_ids: int,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    fs, directory = resolve_file_system(folder)
    encoded = encode(batches)
    for first_batch in encoded:
        file_name = f"{uuid.uuid4().hex}.planes"
        chunks = []
        doc_ids = []
        lengths = []
        id_arrays = _iter_shard_ids(
            chain([first_batch], encoded), shard_ids, doc_ids, lengths
        )
        fs.create_dir(directory)
        with fs.open_output_stream(f"{directory}/{file_name}") as output:
            for block in _iter_blocks(id_arrays, block_ids):
                frames = codec.compress(block)
                chunks.append(
                    {"offset": output.tell(), "plane_sizes": list(map(len, frames))}
                )
                output.writelines(frames)
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_tokens": [sum(lengths)],
                "chunks": [chunks],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths],
            }
        )


def _iter_shard_ids(
    encoded: Iterable[EncodedBatch], shard_ids: int, doc_ids: list, lengths: list
) -> Iterator[np.ndarray]:
    """Yield token IDs until the shard is full, extending ``doc_ids`` and ``lengths`` in place."""
    n_tokens = 0
    for batch_doc_ids, batch_lengths, ids in encoded:
        doc_ids += batch_doc_ids
        lengths += batch_lengths.tolist()
        n_tokens += len(ids)
        yield ids
        if n_tokens >= shard_ids or len(doc_ids) >= MAX_SHARD_DOCUMENTS:
            return


def _iter_blocks(
    id_arrays: Iterable[np.ndarray], block_size: int
) -> Iterator[np.ndarray]:
    buffer = np.zeros(0, np.uint32)
    for ids in id_arrays:
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= block_size:
            yield buffer[:block_size]
            buffer = buffer[block_size:]
    if len(buffer):
        yield buffer


def _read_shards(
    batches: Batches,
    folder: str,
    codec: PlaneCodec,
    block_ids: int,
    wanted: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    fs, directory = resolve_file_system(folder)
    for shard in (
        b[row : row + 1].to_pylist()[0] for b in batches for row in range(len(b))
    ):
        lengths = np.array(shard["lengths"])
        starts = shard["start"] + offsets_from_counts(lengths)[:-1]
        selected = np.flatnonzero((starts + lengths > wanted[0]) & (starts < wanted[1]))
        doc_ids = pa.array(shard["doc_ids"], pa.int64())
        with fs.open_input_file(f"{directory}/{shard['file']}") as file:
            for rows in (
                selected[part]
                for part in slice_by_budget(lengths[selected], _READ_BATCH_TOKENS)
            ):
                offsets, batch_start = (
                    offsets_from_counts(lengths[rows]),
                    starts[rows[0]] - shard["start"],
                )
                ids = _read_ids(
                    file,
                    shard,
                    codec,
                    block_ids,
                    batch_start,
                    batch_start + offsets[-1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(rows),
                        "start": starts[rows],
                        "n_tokens": lengths[rows],
                        "ids": to_binary_array(
                            4 * offsets, ids.astype("<u4", copy=False)
                        ),
                        "file": pa.repeat(f"{folder}/{shard['file']}", len(rows)),
                    }
                )
    release_memory()


def _read_ids(
    file: pa.NativeFile,
    shard: dict,
    codec: PlaneCodec,
    block_ids: int,
    start: int,
    stop: int,
) -> np.ndarray:
    """Read a shard's token IDs in ``[start, stop)``, decompressing only the chunks needed."""
    blocks = []
    for chunk_index in range(start // block_ids, (stop - 1) // block_ids + 1):
        chunk = shard["chunks"][chunk_index]
        file.seek(chunk["offset"])
        frames = [file.read(size) for size in chunk["plane_sizes"]]
        count = min(block_ids, shard["n_tokens"] - chunk_index * block_ids)
        blocks.append(codec.decompress(frames, count))
    return np.concatenate(blocks)[start % block_ids :][: stop - start]
