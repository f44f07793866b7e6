"""Serialize batches of values into compressed binary payloads.

Each shuffled row has about 20 bytes of overhead, roughly three times the size of a word. Stages
that produce one value per word therefore batch thousands of values into each row.
"""

import numpy as np
import pyarrow as pa
import zstandard

_INTEGERS, _RISING_INTEGERS, _FLOATS, _BYTES = range(4)
_HEADER_FIELDS = 4


def pack(*columns: np.ndarray | bytes) -> bytes:
    """Compress arrays of arbitrary lengths into one payload. Booleans are decoded as int64.

    Integers are split into byte planes before compression, since their high bytes rarely vary.
    Non-decreasing integer arrays are also delta-encoded.
    """
    header, blocks = [len(columns)], []
    for column in columns:
        if isinstance(column, bytes):
            header += (_BYTES, len(column), 1, 0)
            blocks.append(column)
        elif column.dtype == np.float64:
            header += (_FLOATS, len(column), 8, 0)
            blocks.append(column.tobytes())
        else:
            values, encoding, base = np.ascontiguousarray(column, "<i8"), _INTEGERS, 0
            if len(values) and (values[1:] >= values[:-1]).all():
                values, encoding, base = (
                    np.ediff1d(values, to_begin=0),
                    _RISING_INTEGERS,
                    values[0],
                )
            byte_width = (
                int(values.view(np.uint64).max(initial=0)).bit_length() + 7
            ) // 8
            header += (encoding, len(values), byte_width, base)
            blocks += [
                values.view(np.uint8)[byte_idx::8].copy()
                for byte_idx in range(byte_width)
            ]
    blocks.insert(0, np.array(header, "<i8").tobytes())
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, blocks)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    compressed = [
        compressor.compress(block) + compressor.flush(flush_mode) for block in blocks
    ]
    return b"".join([*compressed, compressor.flush()])


def unpack(payload: bytes) -> list:
    """Deserialize the columns in a payload created by `pack`."""
    raw = np.frombuffer(zstandard.decompress(payload), np.uint8)
    end = 8 + 8 * _HEADER_FIELDS * int(raw[:8].view("<i8")[0])
    columns = []
    for encoding, length, byte_width, base in (
        raw[8:end].view("<i8").reshape(-1, _HEADER_FIELDS).tolist()
    ):
        start, end = end, end + length * byte_width
        if encoding == _BYTES:
            columns.append(raw[start:end].tobytes())
        elif encoding == _FLOATS:
            columns.append(raw[start:end].copy().view(np.float64))
        elif not byte_width:
            columns.append(np.full(length, base))
        else:
            values = np.zeros(length, "<i8")
            for byte_idx, block in enumerate(
                raw[start:end].reshape(byte_width, length)
            ):
                values.view(np.uint8)[byte_idx::8] = block
            columns.append(
                values.cumsum() + base if encoding == _RISING_INTEGERS else values
            )
    return columns


def pack_rows(rows: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(payload: bytes) -> pa.Table:
    """Deserialize the table in a payload created by `pack_rows`."""
    return pa.ipc.open_stream(payload).read_all()
