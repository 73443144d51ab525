"""Header and EXIF reading from generated and hand-written bytes."""

import struct

import pytest

from pixelfold.functions.imagebytes import RECORD_FIELDS, extract_record
from tests import imagegen


def record(data):
    return dict(zip(RECORD_FIELDS, extract_record(data)))


@pytest.mark.parametrize("little", [True, False])
def test_full_exif_both_byte_orders(little):
    r = record(imagegen.jpeg(4000, 3000, imagegen.full_exif(little=little)))
    assert (r["format"], r["width"], r["height"]) == ("JPEG", 4000, 3000)
    assert r["has_exif"] and not r["exif_damaged"]
    assert r["datetime"] == "2021:03:04 05:06:07"
    assert r["camera_model"] == "EOS 5D"
    assert r["camera_make"] == "Canon "
    assert r["iso"] == 400
    assert r["focal_length"] == 50.0
    assert r["datetime_original"] == "2021:03:04 05:06:00"
    assert r["lat_dms"] == [33.0, 52.0, 12.0]
    assert r["lon_dms"] == [151.0, 12.0, 36.0]
    assert (r["lat_ref"], r["lon_ref"]) == ("S", "E")


def test_hand_written_big_endian_block():
    # IFD0 with one entry: Model = "AB" stored inline (3 bytes with NUL).
    block = b"MM\x00*" + struct.pack(">I", 8) + struct.pack(">H", 1)
    block += struct.pack(">HHI", 0x0110, 2, 3) + b"AB\x00\x00" + struct.pack(">I", 0)
    r = record(imagegen.jpeg(10, 20, block))
    assert (r["width"], r["height"]) == (10, 20)
    assert r["camera_model"] == "AB"
    assert r["datetime"] is None and not r["exif_damaged"]


def test_jpeg_without_exif():
    r = record(imagegen.jpeg(640, 480, jfif=True))
    assert (r["format"], r["width"], r["height"], r["has_exif"]) == ("JPEG", 640, 480, False)
    assert r["datetime"] is None and r["camera_make"] is None


def test_png_dimensions_even_when_named_jpg():
    import numpy as np

    r = record(imagegen.png(np.zeros((7, 5, 3), np.uint8)))
    assert (r["format"], r["width"], r["height"]) == ("PNG", 5, 7)
    assert r["has_exif"] is False


def test_damaged_exif_keeps_dimensions():
    block = b"II*\x00" + struct.pack("<I", 5000)  # first directory offset outside the block
    r = record(imagegen.jpeg(300, 200, block))
    assert (r["format"], r["width"], r["height"]) == ("JPEG", 300, 200)
    assert r["has_exif"] and r["exif_damaged"]
    assert r["datetime"] is None and r["camera_model"] is None and r["camera_make"] is None
    assert r["lat_dms"] is None


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"<html><body>not found</body></html>",  # made-up error page saved under an image name
        b"\xff\xd8\xff\xe1\x01\x24Exif\x00\x00II*\x00",  # cut inside the APP1 segment
        b"\x89PNG\r\n\x1a\n\x00\x00",
        b"GIF89a....",
    ],
)
def test_unreadable_files_give_empty_records(data):
    r = record(data)
    assert all(v is None for v in r.values())


def test_scan_before_frame_is_unreadable():
    data = b"\xff\xd8" + imagegen.segment(0xDA, b"\x00" * 8) + imagegen.segment(0xC0, b"\x08\x00\x10\x00\x10\x03")
    assert record(data)["format"] is None


def test_gps_zero_denominator_and_missing_longitude():
    zero = imagegen.full_exif(lat=((33, 1), (52, 0), (12, 1)))
    r = record(imagegen.jpeg(10, 10, zero))
    assert r["lat_dms"] is None and r["lon_dms"] == [151.0, 12.0, 36.0]
    only_lat = imagegen.full_exif(lon=None, lon_ref=None)
    r = record(imagegen.jpeg(10, 10, only_lat))
    assert r["lat_dms"] == [33.0, 52.0, 12.0] and r["lon_dms"] is None and r["lon_ref"] is None


def test_text_cut_at_first_nul_and_kept_untrimmed():
    block = imagegen.tiff_block([(0x010F, imagegen.ASCII, b"NIKON  \x00\x00junk")])
    r = record(imagegen.jpeg(10, 10, block))
    assert r["camera_make"] == "NIKON  "


def test_focal_length_zero_over_zero_is_null():
    block = imagegen.tiff_block([], [(0x920A, imagegen.RATIONAL, [(0, 0)])])
    assert record(imagegen.jpeg(10, 10, block))["focal_length"] is None
