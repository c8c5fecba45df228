"""Reader and writer for token shard files. A shard consists of little-endian 64-bit words:

    ids              Simple-8b blocks of all documents' token ids, concatenated
    block words      Simple-8b: number of words in each block
    block values     Simple-8b: number of token ids in each block
    lengths          Simple-8b: number of token ids in each document
    doc_id deltas    Simple-8b: each doc_id minus the previous one, modulo 2**64
    trailer          the word count of each of the five sections, followed by `MAGIC`

Documents with a null doc_id come first and have no delta.
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from laudaria.llm.support.arrays import lengths_to_offsets
from laudaria.llm.tokens import simple8b
from laudaria.llm.tokens.encoding import ID_TYPE
from laudaria.llm.tokens.simple8b import BLOCK_VALUES, WORD_TYPE

MAGIC = b"S8BTOK01"

_NUM_SECTIONS = 5
_TRAILER_BYTES = _NUM_SECTIONS * WORD_TYPE.itemsize + len(MAGIC)


class ShardWriter:
    """Streams token ids to a file, buffering only the small index tables until `finish`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._block_words = []
        self._block_values = []
        self._lengths = []
        self._doc_ids = []
        self._id_words = self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, where document d has the tokens `ids[offsets[d]:offsets[d + 1]]`."""
        words, block_offsets = simple8b.encode(ids)
        self._stream.write(words.tobytes())
        self._block_words.append(np.diff(block_offsets))
        self._block_values.append(
            np.diff(np.arange(0, len(ids), BLOCK_VALUES), append=len(ids))
        )
        self._lengths.append(np.diff(offsets))
        self._doc_ids.append(doc_ids.drop_null().cast(pa.int64()).to_numpy())
        self._id_words += len(words)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the index tables and the trailer."""
        tables = [
            np.concatenate(table)
            for table in (self._block_words, self._block_values, self._lengths)
        ]
        tables.append(np.diff(np.concatenate(self._doc_ids), prepend=0))
        sections = [simple8b.encode(table.astype(WORD_TYPE))[0] for table in tables]
        section_sizes = np.array([self._id_words, *map(len, sections)], WORD_TYPE)
        self._stream.write(np.concatenate([*sections, section_sizes]).tobytes() + MAGIC)


class ShardReader:
    """Reads any range of a shard's token ids, decoding only the blocks that contain it.

    `doc_ids` lists the documents. Document d spans token positions `bounds[d]` to `bounds[d + 1]`.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        section_offsets = lengths_to_offsets(
            np.frombuffer(trailer, WORD_TYPE, _NUM_SECTIONS).astype(np.int64)
        )
        block_words, block_values, lengths, doc_id_deltas = (
            simple8b.decode(self._words(start, stop)).astype(np.int64)
            for start, stop in zip(section_offsets[1:], section_offsets[2:])
        )
        self._block_words = lengths_to_offsets(block_words)
        self._block_values = lengths_to_offsets(block_values)
        self.bounds = lengths_to_offsets(lengths)
        null_doc_ids = pa.nulls(len(lengths) - len(doc_id_deltas), pa.int64())
        self.doc_ids = pa.concat_arrays(
            [null_doc_ids, pa.array(np.cumsum(doc_id_deltas))]
        )

    def _words(self, start: int, stop: int) -> np.ndarray:
        word_size = WORD_TYPE.itemsize
        return np.frombuffer(
            self._file.read_at(word_size * (stop - start), word_size * start), WORD_TYPE
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position `start` (inclusive) to `stop` (exclusive)."""
        start_block = np.searchsorted(self._block_values, start, "right") - 1
        stop_block = np.searchsorted(self._block_values, stop)
        values = simple8b.decode(
            self._words(self._block_words[start_block], self._block_words[stop_block]),
            ID_TYPE,
        )
        base_offset = self._block_values[start_block]
        return values[start - base_offset : stop - base_offset]
