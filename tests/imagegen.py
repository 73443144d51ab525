"""Builders for small JPEG and PNG byte strings with known headers and EXIF values.

Everything produced here is made up for the tests: the JPEG files carry real
marker segments, EXIF blocks and frame headers, followed by a few filler
bytes instead of compressed pixels.
"""

import struct
import zlib

import numpy as np

ASCII, SHORT, LONG, RATIONAL = 2, 3, 4, 5


def _value_bytes(endian: str, typ: int, values) -> bytes:
    if typ == ASCII:
        raw = values if isinstance(values, bytes) else values.encode("utf-8")
        return raw + b"\x00"
    if typ == SHORT:
        return struct.pack(f"{endian}{len(values)}H", *values)
    if typ == LONG:
        return struct.pack(f"{endian}{len(values)}I", *values)
    if typ == RATIONAL:
        flat = [x for pair in values for x in pair]
        return struct.pack(f"{endian}{len(flat)}I", *flat)
    raise ValueError(typ)


def _count(typ: int, values) -> int:
    if typ == ASCII:
        raw = values if isinstance(values, bytes) else values.encode("utf-8")
        return len(raw) + 1
    return len(values)


def tiff_block(ifd0: list, exif: list | None = None, gps: list | None = None, little: bool = True) -> bytes:
    """A TIFF structure: IFD0 entries plus optional Exif and GPS sub-directories.

    Entries are (tag, type, values). Sub-directories are linked from IFD0
    with tags 0x8769 and 0x8825.
    """
    e = "<" if little else ">"
    dirs = [list(ifd0)]
    if exif is not None:
        dirs[0].append((0x8769, LONG, [0]))
        dirs.append(list(exif))
    if gps is not None:
        dirs[0].append((0x8825, LONG, [0]))
        dirs.append(list(gps))
    # Lay out: header (8) | dir0 | dir1 | dir2 | data area
    sizes = [2 + 12 * len(d) + 4 for d in dirs]
    offsets = [8]
    for s in sizes[:-1]:
        offsets.append(offsets[-1] + s)
    data_start = offsets[-1] + sizes[-1]
    sub = iter(offsets[1:])
    pointers = {}
    if exif is not None:
        pointers[0x8769] = next(sub)
    if gps is not None:
        pointers[0x8825] = next(sub)
    data = bytearray()
    body = bytearray()
    for d in dirs:
        body += struct.pack(f"{e}H", len(d))
        for tag, typ, values in sorted(d, key=lambda t: t[0]):
            if tag in pointers:
                values = [pointers[tag]]
            raw = _value_bytes(e, typ, values)
            count = _count(typ, values)
            if len(raw) <= 4:
                field = raw.ljust(4, b"\x00")
            else:
                field = struct.pack(f"{e}I", data_start + len(data))
                data += raw
                if len(data) % 2:
                    data += b"\x00"
            body += struct.pack(f"{e}HHI", tag, typ, count) + field
        body += struct.pack(f"{e}I", 0)
    header = (b"II*\x00" if little else b"MM\x00*") + struct.pack(f"{e}I", 8)
    return bytes(header + body + data)


def segment(marker: int, body: bytes) -> bytes:
    return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + body


def jpeg(width: int, height: int, exif: bytes | None = None, jfif: bool = False) -> bytes:
    """SOI, optional APP0/APP1, a baseline frame header, SOS and filler bytes."""
    parts = [b"\xff\xd8"]
    if jfif:
        parts.append(segment(0xE0, b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"))
    if exif is not None:
        parts.append(segment(0xE1, b"Exif\x00\x00" + exif))
    frame = struct.pack(">BHHB", 8, height, width, 3) + b"\x01\x22\x00\x02\x11\x01\x03\x11\x01"
    parts.append(segment(0xC0, frame))
    parts.append(segment(0xDA, b"\x03\x01\x00\x02\x11\x03\x11\x00\x3f\x00"))
    parts.append(b"\x12\x34\x56\x78\xff\xd9")
    return b"".join(parts)


def png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """A complete 8-bit RGB PNG of ``pixels`` (H x W x 3 uint8), every row using one filter."""
    h, w, _ = pixels.shape
    rows = []
    prev = np.zeros(w * 3, dtype=np.int32)
    for y in range(h):
        line = pixels[y].reshape(-1).astype(np.int32)
        if filter_type == 0:
            enc = line
        elif filter_type == 1:
            left = np.concatenate([np.zeros(3, np.int32), line[:-3]])
            enc = (line - left) & 0xFF
        elif filter_type == 2:
            enc = (line - prev) & 0xFF
        elif filter_type == 3:
            left = np.concatenate([np.zeros(3, np.int32), line[:-3]])
            enc = (line - ((left + prev) >> 1)) & 0xFF
        else:
            left = np.concatenate([np.zeros(3, np.int32), line[:-3]])
            upleft = np.concatenate([np.zeros(3, np.int32), prev[:-3]])
            p = left + prev - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            enc = (line - pred) & 0xFF
        rows.append(bytes([filter_type]) + enc.astype(np.uint8).tobytes())
        prev = line

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", ihdr)
        + chunk(b"IDAT", zlib.compress(b"".join(rows)))
        + chunk(b"IEND", b"")
    )


def full_exif(little: bool = True, lat=((33, 1), (52, 1), (12, 1)), lon=((151, 1), (12, 1), (36, 1)),
              lat_ref="S", lon_ref="E") -> bytes:
    """An EXIF block with every field the catalog reads."""
    ifd0 = [
        (0x010F, ASCII, "Canon "),
        (0x0110, ASCII, "EOS 5D"),
        (0x0132, ASCII, "2021:03:04 05:06:07"),
    ]
    exif = [
        (0x8827, SHORT, [400]),
        (0x9003, ASCII, "2021:03:04 05:06:00"),
        (0x920A, RATIONAL, [(50, 1)]),
    ]
    gps = []
    if lat_ref is not None:
        gps.append((1, ASCII, lat_ref))
    if lat is not None:
        gps.append((2, RATIONAL, list(lat)))
    if lon_ref is not None:
        gps.append((3, ASCII, lon_ref))
    if lon is not None:
        gps.append((4, RATIONAL, list(lon)))
    return tiff_block(ifd0, exif, gps, little=little)
