"""Document tokenization. Throughout this package, `ids` is a binary column of little-endian uint32 token ids."""

import os
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.arrays import (
    from_binary,
    gather_binary,
    to_numpy,
    sizes_to_offsets,
    to_binary,
)
from ridelens.llm.documents import (
    ID,
    MEGABYTE,
    TEXT,
    select_id_and_text,
    map_blocks,
    cache_per_worker,
)
from ridelens.llm.words import WordCache, is_ascii_letter, not_space

IDS = "ids"
TOKEN_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's  a test,\n\n of 12 345 words:\t\tÉté\r\nvon A. \N{NO-BREAK SPACE}B.\nC, e.g. d \n"
_ENCODE_BATCH_SIZE = 512


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def token_count(ids: Column | str = IDS) -> Column:
    """Return the number of tokens in each row of a binary token id column."""
    return (F.octet_length(ids) / TOKEN_DTYPE.itemsize).cast("bigint")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode each full text with a `tokenizers` JSON file, append `end_id`, and return `doc_id` and `ids`.

    No other special tokens are added, and special token strings within a text are encoded as ordinary text. A null
    or empty text yields only `end_id`. The tokenizer file is read on the driver and broadcast.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batch(batch):
        ids, offsets = get_encoder().encode(batch[TEXT])
        return batch[ID], to_binary(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return map_blocks(
        select_id_and_text(docs),
        encode_batch,
        f"{ID} bigint, {IDS} binary",
        2 * MEGABYTE,
    )


class TextEncoder:
    """A tokenizer wrapper that encodes each distinct word once and caches the result.

    This is exact for tokenizers that never merge across word boundaries, such as byte-level BPE with the standard
    split pattern. If the tokenizer fails this check on a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_each = partial(_encode_each, tokenizer)
        self._memo = WordCache(self._encode_each)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._encode_by_word(probe)[0],
            from_binary(self._encode_each(probe), TOKEN_DTYPE)[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        if self.by_word:
            return self._encode_by_word(texts)
        return from_binary(self._encode_each(texts.fill_null("")), TOKEN_DTYPE)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts into words and encode them through the cache.

        Splits fall before the last character of a whitespace run, and between an ASCII letter and a period or comma.
        """
        data, offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = ~not_space(data[:-1]) & (data[1:] > 32)
        for lead_byte in _WHITESPACE_LEAD_BYTES:
            is_boundary[:-2] &= data[1:] != lead_byte
        is_boundary[1:-1] |= is_ascii_letter(data[:-1]) & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        # Never split before a text's last byte, since the lookahead there reads into the next text.
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        return gather_binary(
            self._memo(words.dictionary),
            to_numpy(words.indices),
            np.searchsorted(boundaries, offsets),
            TOKEN_DTYPE,
        )


def _encode_each(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    strings = strings.cast(pa.large_string())
    ids = array("I")
    sizes = []
    for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
        batch = (
            strings[start : start + _ENCODE_BATCH_SIZE]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            sizes.append(len(encoding))
    return to_binary(
        np.array(ids, TOKEN_DTYPE), sizes_to_offsets(np.array(sizes, np.int64))
    )
