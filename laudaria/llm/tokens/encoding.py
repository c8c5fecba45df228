"""Tokenize whole documents into the same token ids that the `tokenizers` library produces."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laudaria.llm.support.arrays import binary_array, expand_ranges, list_array
from laudaria.llm.support.tasks import add_columns_from_text
from laudaria.llm.tokens.fragments import FragmentSplitter, FragmentCache

END_ID = 0
# Token ids are stored with this dtype in a binary column, so `numpy.frombuffer` can read them zero-copy.
ID_TYPE = np.dtype("<u4")

_MAX_TOKENIZER_FILE_BYTES = 64 << 20


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file, so executors do not need access to the file."""
    file = Path(path)
    if file.stat().st_size > _MAX_TOKENIZER_FILE_BYTES:
        raise ValueError(f"{path} is larger than {_MAX_TOKENIZER_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(file.read_text("utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes batches of texts, using a cache to tokenize each distinct fragment once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._cutter = FragmentSplitter(tokenizer_json)
        self._memo = FragmentCache(self._encode_fragments)

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [token.id for token in tokenize(word)]
                if word
                else encode(fragment, add_special_tokens=False).ids
            )
            for fragment, word in zip(
                fragments, self._cutter.plain_pre_tokens(fragments)
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        fragments, fragment_offsets = self._cutter.cut(texts)
        distinct_ids, indices = self._memo.look_up(fragments)
        ids_with_end = pa.concat_arrays(
            [distinct_ids, pa.array([[end_id]], distinct_ids.type)]
        )
        ids = ids_with_end.take(
            np.insert(indices, fragment_offsets[1:], len(distinct_ids))
        )
        text_offsets = ids.offsets.to_numpy()[
            fragment_offsets + np.arange(len(fragment_offsets))
        ]
        return ids.values.to_numpy().astype(ID_TYPE), text_offsets.astype(np.int64)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> Encoder:
    """Return this Python worker's shared encoder, so its fragment cache is reused across tasks."""
    return Encoder(tokenizer_json)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split only documents longer than `max_tokens`.

    Returns one row per piece: doc_id, `piece` (zero-based index), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32). Every piece except a document's last has
    exactly `max_tokens` tokens. A null or empty text yields one piece containing only the end id.
    Duplicate rows yield duplicate pieces.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_split(texts: pa.Array) -> dict:
        ids, text_offsets = worker_encoder(tokenizer_bc.value).encode(texts, end_id)
        doc_idx, piece_idx = expand_ranges(
            np.zeros(len(texts), np.int64), -(-np.diff(text_offsets) // max_tokens)
        )
        piece_offsets = np.append(
            text_offsets[doc_idx] + piece_idx * max_tokens, len(ids)
        )
        return {
            "pieces": list_array(
                doc_idx, binary_array(ids, piece_offsets * ID_TYPE.itemsize), len(texts)
            )
        }

    encoded = add_columns_from_text(
        docs.select("doc_id", "text"), "text", encode_and_split, "pieces array<binary>"
    )
    return encoded.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )
