"""Serialisation of integer arrays as memory-mappable files and as compressed shuffle payloads."""

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem


def write_arrays(path: str, arrays: Iterable[np.ndarray]) -> None:
    """Write length-prefixed arrays to an absolute path or URI. A task that runs twice leaves one complete file."""
    fs, fs_path = _locate(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    temp_path = f"{fs_path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        for array in arrays:
            file.write(
                array.nbytes.to_bytes(8, "little")
                + array.tobytes()
                + bytes(-array.nbytes % 8)
            )
    fs.move(temp_path, fs_path)


def map_arrays(path: str) -> Iterator[np.ndarray]:
    """Yield the bytes of each array in a file. Local files are memory-mapped; remote files are read in full."""
    fs, fs_path = _locate(path)
    with (
        pa.memory_map(fs_path)
        if fs.type_name == "local"
        else fs.open_input_file(fs_path)
    ) as file:
        data = np.frombuffer(file.read_buffer(), np.uint8)
    while len(data):
        size = int.from_bytes(data[:8], "little")
        yield data[8 : 8 + size]
        data = data[8 + size + -size % 8 :]


def compressed(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays of non-negative integers into one payload, split into byte planes for a better ratio."""
    shapes = [
        (len(array), -(-int(array.max(initial=0)).bit_length() // 8))
        for array in arrays
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(length * width for length, width in shapes)
    )
    parts = [bytes([len(arrays)]), np.array(shapes, "<u4").tobytes()]
    for array, (length, width) in zip(arrays, shapes):
        for plane in (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(length, array.itemsize)
            .T[:width]
        ):
            parts += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def decompress_arrays(payload: bytes) -> Iterator[np.ndarray]:
    """Yield the arrays of a `compressed` payload as int64."""
    shapes = np.frombuffer(payload, "<u4", 2 * payload[0], 1)
    planes = np.frombuffer(zstandard.decompress(payload[1 + shapes.nbytes :]), np.uint8)
    for length, width in shapes.reshape(-1, 2).tolist():
        array = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            array[:, byte_index], planes = planes[:length], planes[length:]
        yield array.view("<i8").ravel()


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve the Arrow file system and path, mapping Hadoop's `s3a` scheme to `s3`."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", path))
