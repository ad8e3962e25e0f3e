"""The ``.rans`` token file format. All numbers are little-endian.

=============  ==============================================================================================
preamble       ``TLRANS01``; uint32 fields for tokens per block, symbol count, document count, block count
               and compressed header size; then the CRC-32 of the preceding bytes and the header
header (zlib)  the frequency table shared by all blocks; a ``DOCUMENT`` entry per document; a ``CHECKPOINT``
               entry per block
blocks         the concatenated token ids of all documents, in independently encoded blocks
=============  ==============================================================================================

A reader only needs the header and the blocks that contain the requested token ids.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from tickloom.llm import ragged, rans
from tickloom.llm.rans import CorruptTokensError, FrequencyTable

MAGIC = b"TLRANS01"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
CHECKPOINT = np.dtype([("size", "<u4"), ("payload_crc32", "<u4"), ("ids_crc32", "<u4")])
_PREAMBLE = struct.Struct("<8s5I")
_CHECKSUM = struct.Struct("<I")
_BLOCKS_PER_BATCH = 128
_COUNT_CHUNK_SIZE = 1 << 17


def write_file(
    output: BinaryIO, documents: np.ndarray, ids: np.ndarray, block_tokens: int
) -> None:
    """Write ``DOCUMENT`` entries and their uint32 token ids."""
    table = FrequencyTable.from_counts(_count_token_ids(ids))
    payloads, checkpoints = [], []
    for start_block, n_blocks, block_size in _group_blocks_by_size(
        0, -(-len(ids) // block_tokens), len(ids), block_tokens
    ):
        blocks = ids[start_block * block_tokens :][: n_blocks * block_size].reshape(
            n_blocks, block_size
        )
        for block, payload in zip(blocks, rans.encode(blocks, table)):
            payloads.append(payload)
            checkpoints.append((len(payload), zlib.crc32(payload), zlib.crc32(block)))

    sections = (
        table.frequencies.astype("<u4"),
        documents,
        np.array(checkpoints, CHECKPOINT),
    )
    header = zlib.compress(b"".join(section.tobytes() for section in sections))
    preamble = _PREAMBLE.pack(MAGIC, block_tokens, *map(len, sections), len(header))
    output.write(
        b"".join(
            [preamble, _CHECKSUM.pack(zlib.crc32(preamble + header)), header, *payloads]
        )
    )


class TokenFile:
    """Reader for an open token file. Raises ``CorruptTokensError`` on any checksum mismatch."""

    def __init__(self, source: BinaryIO):
        self._source = source
        preamble = source.read(_PREAMBLE.size)
        checksum = source.read(_CHECKSUM.size)
        if not preamble.startswith(MAGIC) or len(checksum) < _CHECKSUM.size:
            raise CorruptTokensError("not a token file")
        _, self._block_tokens, n_symbols, n_documents, n_blocks, header_size = (
            _PREAMBLE.unpack(preamble)
        )
        header = source.read(header_size)
        if _CHECKSUM.pack(zlib.crc32(preamble + header)) != checksum:
            raise CorruptTokensError("the header fails its checksum")

        header = zlib.decompress(header)
        self._table = FrequencyTable(np.frombuffer(header, "<u4", n_symbols))
        self.documents = np.frombuffer(header, DOCUMENT, n_documents, 4 * n_symbols)
        self._checkpoints = np.frombuffer(
            header, CHECKPOINT, n_blocks, 4 * n_symbols + self.documents.nbytes
        )
        self._positions = source.tell() + ragged.sizes_to_offsets(
            self._checkpoints["size"]
        )
        self.bounds = ragged.sizes_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``."""
        start_block = start // self._block_tokens
        end_block = -(-end // self._block_tokens)
        batches = _group_blocks_by_size(
            start_block, end_block, int(self.bounds[-1]), self._block_tokens
        )
        ids = np.concatenate(
            [np.zeros(0, "<u4"), *(self._decode(*batch).ravel() for batch in batches)]
        )
        return ids[start - start_block * self._block_tokens :][: end - start]

    def _decode(self, start_block: int, n_blocks: int, block_size: int) -> np.ndarray:
        checkpoints = self._checkpoints[start_block : start_block + n_blocks]
        self._source.seek(int(self._positions[start_block]))
        payloads = [
            self._source.read(length) for length in checkpoints["size"].tolist()
        ]
        if list(map(zlib.crc32, payloads)) != checkpoints["payload_crc32"].tolist():
            raise CorruptTokensError("a block fails its checksum")
        blocks = rans.decode(payloads, block_size, self._table)
        if list(map(zlib.crc32, blocks)) != checkpoints["ids_crc32"].tolist():
            raise CorruptTokensError("decoded ids fail their checksum")
        return blocks


def _count_token_ids(ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token id, in chunks because ``np.bincount`` first copies its input to 64 bits."""
    n_symbols = int(ids.max()) + 1
    chunks = np.split(ids, range(_COUNT_CHUNK_SIZE, len(ids), _COUNT_CHUNK_SIZE))
    return sum(np.bincount(chunk, minlength=n_symbols) for chunk in chunks)


def _group_blocks_by_size(
    start_block: int, end_block: int, n_tokens: int, block_tokens: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first block, block count, tokens per block) batches covering ``[start_block, end_block)``.

    Only the last block of a file can be partial.
    """
    full_blocks_end = min(end_block, n_tokens // block_tokens)
    for batch_start in range(start_block, full_blocks_end, _BLOCKS_PER_BATCH):
        yield batch_start, min(
            _BLOCKS_PER_BATCH, full_blocks_end - batch_start
        ), block_tokens
    if end_block > full_blocks_end:
        yield full_blocks_end, 1, n_tokens % block_tokens
