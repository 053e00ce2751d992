"""Encode texts with a saved tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from legwork.llm.batches import to_binary_array, offsets_from_counts
from legwork.llm.words import SPLIT_PRESERVING_CASE, split_words

MAX_CACHE_BYTES = 64 << 20

_WORD_BATCH_SIZE = 512
_PROBE_TEXT = " A probe,\tit's\n\nsplit  at 12 spaces: été 猫 "


class Encoder:
    """Tokenizer wrapper for Spark tasks. The file is read once on the driver and broadcast.

    If a tokenizer discards whitespace, a text's token IDs are the concatenated IDs of its words.
    With ``by_word``, each Python worker keeps a bounded cache of token IDs per word, which is many
    times faster. ``by_word`` raises ``ValueError`` if the tokenizer is found to encode whitespace.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, by_word: bool = False
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        if by_word and text_ids != list(chain(*word_ids)):
            raise ValueError(f"{tokenizer_file} does not encode a text word by word")
        self.highest_id = max(tokenizer.get_vocab().values())
        self._by_word = by_word
        # Workers reuse broadcast values across tasks, so this dict also acts as a per-worker cache.
        empty = pa.array([], pa.binary())
        shared = {"definition": tokenizer.to_str(), "words": empty, "ids": empty}
        self._shared = spark.sparkContext.broadcast(shared)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and the ``len(texts) + 1`` offsets delimiting each text."""
        if not self._by_word:
            return self._encode_each(texts)
        words = split_words(texts, SPLIT_PRESERVING_CASE)
        dict_array = words.to_arrow().dictionary_encode()
        _, byte_offsets, data = (
            self._encode_words(dict_array.dictionary).take(dict_array.indices).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int32, len(dict_array) + 1)[words.bounds]
            // 4
        )
        return np.frombuffer(data or b"", np.uint32, offsets[-1]), offsets

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words via the cache, packing each word's token IDs as 32-bit integers."""
        cache = self._shared.value
        input_indices = pc.index_in(cache["words"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        id_arrays = [cache["ids"]]
        cache_indices[cache_indices < 0] = len(input_indices) + np.arange(len(uncached))
        for start in range(0, len(uncached), _WORD_BATCH_SIZE):
            batch = uncached[start : start + _WORD_BATCH_SIZE]
            ids, offsets = self._encode_each(batch.to_numpy(zero_copy_only=False))
            id_arrays.append(to_binary_array(4 * offsets, ids))
        encoded = pa.concat_arrays(id_arrays)
        if cache["words"].nbytes + uncached.nbytes + encoded.nbytes <= MAX_CACHE_BYTES:
            cache.update(
                words=pa.concat_arrays([cache["words"], uncached]), ids=encoded
            )
        return encoded.take(cache_indices)

    def _encode_each(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        shared = self._shared.value
        if "tokenizer" not in shared:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            shared["tokenizer"] = Tokenizer.from_str(shared["definition"])
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = shared["tokenizer"].encode_batch_fast(
            decoded, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), offsets_from_counts(
            list(map(len, ids))
        )
