"""Header and EXIF reader for JPEG and PNG bytes.

This is the per-file helper behind the extraction jobs: it reads only
headers (JPEG marker segments, the PNG IHDR chunk and the TIFF directories
of an EXIF block), never pixels, so it is cheap enough to run inside an
Arrow-batched UDF over a table of file contents.

Every reader returns plain Python values and never raises on bad input: a
damaged file yields ``None`` fields instead.
"""

from __future__ import annotations

import struct

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Start-of-frame markers carry the frame size: C0-CF except DHT (C4),
# JPG (C8) and DAC (CC).
_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
# Markers that stand alone, without a length field.
_STANDALONE_MARKERS = frozenset(range(0xD0, 0xD9)) | {0x01}
_SOS = 0xDA
_APP1 = 0xE1
_EXIF_PREFIX = b"Exif\x00\x00"

# TIFF field types and their sizes in bytes.
_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8}

# EXIF tags read by the catalog.
TAG_ORIENTATION = 0x0112
TAG_MAKE = 0x010F
TAG_MODEL = 0x0110
TAG_DATETIME = 0x0132
TAG_EXIF_IFD = 0x8769
TAG_GPS_IFD = 0x8825
TAG_ISO = 0x8827
TAG_DATETIME_ORIGINAL = 0x9003
TAG_FOCAL_LENGTH = 0x920A
GPS_LAT_REF, GPS_LAT, GPS_LON_REF, GPS_LON = 1, 2, 3, 4


class _OutOfBlock(Exception):
    """An offset or length points outside the EXIF block."""


def read_jpeg_header(data: bytes):
    """Walk JPEG marker segments up to the frame header.

    Returns ``(width, height, exif_block)`` where ``exif_block`` is the
    body after ``Exif\\0\\0`` of the first such APP1 segment before the frame
    header (``None`` if there is none), or ``None`` when no frame header is
    reached before start-of-scan or the end of the data.
    """
    n = len(data)
    if n < 2 or data[0] != 0xFF or data[1] != 0xD8:
        return None
    exif = None
    i = 2
    while i < n:
        if data[i] != 0xFF:
            return None
        # Skip fill bytes between segments.
        while i < n and data[i] == 0xFF:
            i += 1
        if i >= n:
            return None
        marker = data[i]
        i += 1
        if marker in _STANDALONE_MARKERS:
            continue
        if marker == _SOS:
            return None
        if i + 2 > n:
            return None
        seg_len = (data[i] << 8) | data[i + 1]
        if seg_len < 2 or i + seg_len > n:
            return None
        body = i + 2
        if marker in _SOF_MARKERS:
            if seg_len < 7:
                return None
            height = (data[body + 1] << 8) | data[body + 2]
            width = (data[body + 3] << 8) | data[body + 4]
            return width, height, exif
        if marker == _APP1 and exif is None:
            seg = data[body : i + seg_len]
            if seg.startswith(_EXIF_PREFIX):
                exif = bytes(seg[len(_EXIF_PREFIX) :])
        i += seg_len
    return None


def read_png_header(data: bytes):
    """Return ``(width, height)`` from the IHDR chunk, or ``None``."""
    if len(data) < 24 or not data.startswith(PNG_SIGNATURE) or data[12:16] != b"IHDR":
        return None
    width, height = struct.unpack(">II", data[16:24])
    return width, height


class _Tiff:
    """Random access to one TIFF structure held in ``block``."""

    def __init__(self, block: bytes):
        if len(block) < 8 or block[:2] not in (b"II", b"MM"):
            raise _OutOfBlock("no TIFF header")
        self.block = block
        self.endian = "<" if block[:2] == b"II" else ">"
        (self.ifd0,) = self.unpack("I", 4)

    def unpack(self, fmt: str, offset: int):
        size = struct.calcsize(self.endian + fmt)
        if offset < 0 or offset + size > len(self.block):
            raise _OutOfBlock(f"offset {offset} outside block")
        return struct.unpack_from(self.endian + fmt, self.block, offset)

    def directory(self, offset: int) -> dict:
        """Map tag -> (type, count, value_field_offset) for one IFD."""
        (count,) = self.unpack("H", offset)
        if offset + 2 + 12 * count > len(self.block):
            raise _OutOfBlock("directory runs past block")
        entries = {}
        for k in range(count):
            pos = offset + 2 + 12 * k
            tag, typ, cnt = self.unpack("HHI", pos)
            entries.setdefault(tag, (typ, cnt, pos + 8))
        return entries

    def value_bytes(self, entry) -> bytes:
        typ, cnt, field = entry
        size = _TYPE_SIZES.get(typ, 1) * cnt
        if size <= 4:
            start = field
        else:
            (start,) = self.unpack("I", field)
        if start + size > len(self.block):
            raise _OutOfBlock("value outside block")
        return self.block[start : start + size]

    def text(self, entry) -> str:
        raw = self.value_bytes(entry)
        cut = raw.find(b"\x00")
        if cut >= 0:
            raw = raw[:cut]
        return raw.decode("utf-8", errors="replace")

    def numbers(self, entry) -> list:
        """Values of an integer or rational field, rationals as (num, den)."""
        typ = entry[0]
        raw = self.value_bytes(entry)
        e = self.endian
        if typ in (5, 10):
            code = "I" if typ == 5 else "i"
            vals = struct.unpack(f"{e}{2 * entry[1]}{code}", raw)
            return list(zip(vals[0::2], vals[1::2]))
        code = {1: "B", 3: "H", 4: "I", 6: "b", 8: "h", 9: "i", 7: "B"}.get(typ)
        if code is None:
            return []
        return list(struct.unpack(f"{e}{entry[1]}{code}", raw))


def _sub_directory(tiff: _Tiff, ifd0: dict, tag: int):
    if tag not in ifd0:
        return None
    offsets = tiff.numbers(ifd0[tag])
    if not offsets:
        return None
    return tiff.directory(int(offsets[0]))


def _text_of(tiff: _Tiff, ifd: dict, tag: int):
    return tiff.text(ifd[tag]) if tag in ifd else None


def exif_basics(block):
    """``(damaged, datetime, camera_model)`` from IFD0 of an EXIF block."""
    try:
        tiff = _Tiff(block)
        ifd0 = tiff.directory(tiff.ifd0)
        return False, _text_of(tiff, ifd0, TAG_DATETIME), _text_of(tiff, ifd0, TAG_MODEL)
    except (_OutOfBlock, struct.error):
        return True, None, None


def exif_orientation(block):
    """How the stored picture is to be turned (first value of the Orientation tag), or ``None``."""
    try:
        tiff = _Tiff(block)
        entry = tiff.directory(tiff.ifd0).get(TAG_ORIENTATION)
        values = tiff.numbers(entry) if entry and entry[0] == 3 else []
        return values[0] if values else None
    except (_OutOfBlock, struct.error):
        return None


def exif_capture_settings(block):
    """``(camera_make, iso, focal_length, datetime_original)``, all ``None`` if damaged."""
    try:
        tiff = _Tiff(block)
        ifd0 = tiff.directory(tiff.ifd0)
        make = _text_of(tiff, ifd0, TAG_MAKE)
        sub = _sub_directory(tiff, ifd0, TAG_EXIF_IFD)
        iso = focal = original = None
        if sub is not None:
            original = _text_of(tiff, sub, TAG_DATETIME_ORIGINAL)
            if TAG_ISO in sub:
                values = tiff.numbers(sub[TAG_ISO])
                if values and not isinstance(values[0], tuple):
                    iso = int(values[0])
            if TAG_FOCAL_LENGTH in sub:
                values = tiff.numbers(sub[TAG_FOCAL_LENGTH])
                if values and isinstance(values[0], tuple) and values[0][1] != 0:
                    focal = values[0][0] / values[0][1]
        return make, iso, focal, original
    except (_OutOfBlock, struct.error):
        return None, None, None, None


def _dms(tiff: _Tiff, gps: dict, tag: int):
    if tag not in gps:
        return None
    values = tiff.numbers(gps[tag])
    if len(values) < 3 or not all(isinstance(v, tuple) for v in values[:3]):
        return None
    if any(den == 0 for _, den in values[:3]):
        return None
    return [num / den for num, den in values[:3]]


def exif_gps(block):
    """``(lat_dms, lon_dms, lat_ref, lon_ref)`` from the GPS directory."""
    try:
        tiff = _Tiff(block)
        ifd0 = tiff.directory(tiff.ifd0)
        gps = _sub_directory(tiff, ifd0, TAG_GPS_IFD)
        if gps is None:
            return None, None, None, None
        return (
            _dms(tiff, gps, GPS_LAT),
            _dms(tiff, gps, GPS_LON),
            _text_of(tiff, gps, GPS_LAT_REF),
            _text_of(tiff, gps, GPS_LON_REF),
        )
    except (_OutOfBlock, struct.error):
        return None, None, None, None


# Field order of one extracted record; see ``extract_record``.
RECORD_FIELDS = (
    "format", "width", "height", "has_exif", "exif_damaged",
    "datetime", "camera_model", "camera_make", "iso", "focal_length",
    "datetime_original", "lat_dms", "lon_dms", "lat_ref", "lon_ref", "orientation",
)


def extract_record(data) -> tuple:
    """Everything the catalog reads from one file's bytes, as a tuple in ``RECORD_FIELDS`` order."""
    empty = (None,) * len(RECORD_FIELDS)
    if data is None:
        return empty
    data = bytes(data)
    jpeg = read_jpeg_header(data)
    if jpeg is not None:
        width, height, block = jpeg
        if block is None:
            return ("JPEG", width, height, False, False) + (None,) * 11
        damaged, dt, model = exif_basics(block)
        make, iso, focal, original = exif_capture_settings(block)
        lat, lon, lat_ref, lon_ref = exif_gps(block)
        return ("JPEG", width, height, True, damaged, dt, model, make, iso, focal,
                original, lat, lon, lat_ref, lon_ref, exif_orientation(block))
    png = read_png_header(data)
    if png is not None:
        return ("PNG", png[0], png[1], False, False) + (None,) * 11
    return empty
