"""Reference image encoders and decoders written from the format specifications, independent of the library."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
# (start row, start column, row step, column step) for each of the seven passes of an interlaced PNG.
ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)


def noise(height: int, width: int, channels: int = 1, seed: int = 0) -> np.ndarray:
    return np.random.default_rng([height, width, seed]).integers(
        0, 256, (height, width, channels), np.uint8
    )


def png(
    samples: np.ndarray,
    palette: np.ndarray | None = None,
    interlaced: bool = False,
    extra: bytes = b"",
) -> bytes:
    height, width, channels = samples.shape
    big_endian = samples.astype(samples.dtype.newbyteorder(">"))
    passes = (
        [
            big_endian[y::row_step, x::col_step]
            for y, x, row_step, col_step in ADAM7_PASSES
        ]
        if interlaced
        else [big_endian]
    )
    data = zlib.compress(
        b"".join(
            b"\0" + scanline.tobytes()
            for subimage in passes
            if subimage.size
            for scanline in subimage
        )
    )
    colour_type = PNG_COLOUR_TYPES[channels] if palette is None else 3
    chunks = [
        b"IHDR"
        + struct.pack(
            ">IIBBBBB",
            width,
            height,
            8 * samples.itemsize,
            colour_type,
            0,
            0,
            interlaced,
        )
    ]
    chunks += [] if palette is None else [b"PLTE" + palette.tobytes()]
    chunks += [extra] if extra else []
    chunks += [b"IDAT" + data[:5], b"IDAT" + data[5:], b"IEND"]
    encoded_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return PNG_SIGNATURE + b"".join(encoded_chunks)


def make_noisy_png(seed: int) -> bytes:
    return png(noise(12, 12, seed=seed))


def make_gradient_png(seed: int) -> bytes:
    return png(
        (np.arange(144).reshape(12, 12, 1) + noise(12, 12, seed=seed) // 64).astype(
            np.uint8
        )
    )


def bmp(samples: np.ndarray) -> bytes:
    height, width, _ = samples.shape
    data = b"".join(
        scanline[:, ::-1].tobytes() + bytes(width % 4) for scanline in samples[::-1]
    )
    header = struct.pack(
        "<IIIIiiHHII", 54 + len(data), 0, 54, 40, width, height, 1, 24, 0, len(data)
    )
    return b"BM" + header + bytes(16) + data


def tiff(
    *pages: np.ndarray, order: str = "<", deflate: bool = False, cmyk: bool = False
) -> bytes:
    """Encode a TIFF with each page's IFD before its data, so that truncating the file removes pixels first."""
    content = (b"II" if order == "<" else b"MM") + struct.pack(order + "HI", 42, 8)
    for page_number, page in enumerate(pages, 1):
        height, width, channels = page.shape
        data = zlib.compress(page.tobytes()) if deflate else page.tobytes()
        tags = {256: width, 257: height, 258: 8, 259: 8 if deflate else 1}
        tags |= {
            262: 5 if cmyk else min(channels, 2),
            273: 0,
            277: channels,
            278: height,
            279: len(data),
        }
        tags |= {338: 2} if channels == 4 and not cmyk else {}
        bit_depths_offset = len(content) + 6 + 12 * len(tags)
        tags[273] = bit_depths_offset + 8
        entries = {
            tag: struct.pack(order + "HHIHH", tag, 3, 1, value & 0xFFFF, 0)
            for tag, value in tags.items()
        }
        entries |= {
            tag: struct.pack(order + "HHII", tag, 4, 1, tags[tag])
            for tag in tags
            if tags[tag] > 0xFFFF
        }
        if channels > 1:
            entries[258] = struct.pack(
                order + "HHII", 258, 3, channels, bit_depths_offset
            )
        next_ifd_offset = 0 if page_number == len(pages) else tags[273] + len(data)
        content += struct.pack(order + "H", len(tags)) + b"".join(entries.values())
        content += struct.pack(order + "I4H", next_ifd_offset, 8, 8, 8, 8) + data
    return content


def jpeg(blocks: np.ndarray, height: int, width: int) -> bytes:
    """Encode a baseline JPEG of uniform 8x8 blocks, as grayscale or as inverted CMYK with an Adobe marker."""
    channels = np.atleast_3d(blocks).shape[2]
    bits = ""
    previous_levels = [128] * channels
    component_ids = range(1, channels + 1)
    for level in blocks.ravel().tolist():
        dc_diff = 8 * (level - previous_levels.pop(0))
        previous_levels.append(level)
        size = abs(dc_diff).bit_length()
        bits += (
            f"{size:04b}"
            + (
                f"{dc_diff if dc_diff > 0 else dc_diff + (1 << size) - 1:0{size}b}"
                if size
                else ""
            )
            + "0"
        )
    bits += "1" * (-len(bits) % 8)
    segments = [
        *[(0xEE, b"Adobe" + struct.pack(">HHHB", 100, 0, 0, 0))] * (channels == 4),
        (0xDB, b"\0" + b"\1" * 64),
        (
            0xC0,
            struct.pack(">BHHB", 8, height, width, channels)
            + b"".join(bytes([n, 0x11, 0]) for n in component_ids),
        ),
        (0xC4, b"\x00" + bytes([0, 0, 0, 12] + [0] * 12) + bytes(range(12))),
        (0xC4, b"\x10" + bytes([1] + [0] * 15) + b"\0"),
        (
            0xDA,
            bytes([channels])
            + b"".join(bytes([n, 0]) for n in component_ids)
            + bytes([0, 63, 0]),
        ),
    ]
    headers = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload
        for marker, payload in segments
    )
    return (
        b"\xff\xd8"
        + headers
        + int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0")
        + b"\xff\xd9"
    )


def read_samples(content: bytes) -> np.ndarray | None:
    """Decode a basic 8-bit PNG, BMP or grayscale TIFF, returning None for unsupported or truncated files."""
    readers = {
        PNG_SIGNATURE[:2]: _read_png,
        b"BM": _read_bmp,
        b"II": _read_tiff,
        b"MM": _read_tiff,
    }
    try:
        return readers[content[:2]](content)
    except (KeyError, IndexError, ValueError, struct.error, zlib.error):
        return None


def _read_png(content: bytes) -> np.ndarray:
    width, height, _, colour_type = struct.unpack_from(">IIBB", content, 16)
    channels = {code: count for count, code in PNG_COLOUR_TYPES.items()}[colour_type]
    offset, data = 8, b""
    while offset + 8 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    raw = zlib.decompressobj().decompress(data)
    stride = width * channels
    scanlines = [[0] * stride]
    for start in range(0, height * (stride + 1), stride + 1):
        above, scanline = scanlines[-1], []
        for i in range(stride):
            left, upper_left = (
                (scanline[i - channels], above[i - channels])
                if i >= channels
                else (0, 0)
            )
            estimate = left + above[i] - upper_left
            paeth = min(
                (abs(estimate - value), rank, value)
                for rank, value in enumerate((left, above[i], upper_left))
            )
            scanline.append(
                (
                    raw[start + 1 + i]
                    + (0, left, above[i], (left + above[i]) // 2, paeth[2])[raw[start]]
                )
                % 256
            )
        scanlines.append(scanline)
    return np.array(scanlines[1:]).reshape(height, width, channels)


def _read_bmp(content: bytes) -> np.ndarray:
    data_offset, _, width, height = struct.unpack_from("<IIii", content, 10)
    stride = 3 * width + width % 4
    scanlines = [
        np.frombuffer(content, np.uint8, 3 * width, data_offset + y * stride)
        for y in range(abs(height))
    ]
    return np.array(scanlines[::-1] if height > 0 else scanlines).reshape(-1, width, 3)[
        :, :, ::-1
    ]


def _read_tiff(content: bytes) -> np.ndarray:
    order = "<" if content[:2] == b"II" else ">"
    (ifd_offset,) = struct.unpack_from(order + "I", content, 4)
    tags = {}
    for i in range(struct.unpack_from(order + "H", content, ifd_offset)[0]):
        entry_offset = ifd_offset + 2 + 12 * i
        tag, field_type, count, value_offset = struct.unpack_from(
            order + "HHII", content, entry_offset
        )
        fmt = f"{order}{count}{'H' if field_type == 3 else 'I'}"
        if field_type in (3, 4):
            tags[tag] = struct.unpack_from(
                fmt,
                content,
                entry_offset + 8 if struct.calcsize(fmt) <= 4 else value_offset,
            )
    data = b"".join(
        content[start : start + size] for start, size in zip(tags[273], tags[279])
    )
    return np.frombuffer(data, np.uint8).reshape(tags[257][0], tags[256][0], 1)
