"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table and the user metadata (``note``) are stored in skippable frames, so any zstd decoder
can read the file as the concatenated contents of its data frames.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tallyhouse.llm.batches import lengths_to_offsets

# Magic numbers and checksum flag defined by the format. The metadata frame can use any skippable
# magic number other than the seek table's.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("content", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(OSError):
    """Raised when a file is malformed or fails an integrity check."""


def _checksum(content) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Writes frames to a stream. ``n_bytes`` is the number of bytes written so far."""

    def __init__(self, stream: pa.NativeFile, level: int = 3):
        self.n_bytes = 0
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = []

    def write_frame(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, note: bytes) -> None:
        """Finalize the file by writing the ``note`` metadata frame and the seek table."""
        self._append(_build_skippable_frame(_NOTE_MAGIC, note), b"")
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        self.n_bytes += self._stream.write(
            _build_skippable_frame(_TABLE_MAGIC, seek_table)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self.n_bytes += self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access frame reader. Only the seek table and ``note`` metadata are read on open."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, table_end)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        n_frames, flags, magic = _FOOTER.unpack(footer)
        table_start = table_end - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or table_start < 0:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        self._entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_ENTRY_DTYPE
        )
        self._bounds = lengths_to_offsets(self._entries["stored"]).tolist()
        if self._bounds[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError("The seek table does not add up to the file's size.")
        self.note = self._stored(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        self.content_sizes = self._entries["content"][:-1]

    def read_frame(self, index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        try:
            content = self._decompressor.decompress(self._stored(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed.") from error
        if _checksum(content) != self._entries["checksum"][index]:
            raise CorruptFileError(f"Frame {index} fails its checksum.")
        return content

    def _stored(self, index: int) -> bytes:
        start, end = self._bounds[index : index + 2]
        return self._file.read_at(end - start, start)
