"""Photo sets and exact CSV files, on rows made up for the tests."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelflow.operators.photos import bilinear_resize, decode_by_content, photo_set
from labelflow.plans import images
from labelflow.sources.ingest import PRODUCT_REVIEW_SCHEMA, read_exact_csv, write_exact_csv


def png(pixels, kind):
    """A PNG file; ``kind`` is its colour type."""
    rows = b"".join(b"\0" + row.tobytes() for row in pixels)
    chunk = lambda name, data: struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    head = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, kind, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def brute_resize(pixels, size):
    h, w, _ = pixels.shape
    out = np.empty((size, size, 3))
    for r in range(size):
        for c in range(size):
            y = min(max((r + 0.5) * h / size - 0.5, 0), h - 1)
            x = min(max((c + 0.5) * w / size - 0.5, 0), w - 1)
            a, b = int(y), int(x)
            e, f = min(a + 1, h - 1), min(b + 1, w - 1)
            top = pixels[a, b] * (1 - x + b) + pixels[a, f] * (x - b)
            out[r, c] = top * (1 - y + a) + (pixels[e, b] * (1 - x + b) + pixels[e, f] * (x - b)) * (y - a)
    return out


@pytest.mark.parametrize("shape, size", [((5, 9), 4), ((3, 2), 16), ((1, 1), 3), ((40, 7), 7)])
def test_bilinear_resize_equals_its_definition(shape, size):
    pixels = np.random.default_rng(0).integers(0, 256, (*shape, 3)).astype(float)
    assert np.allclose(bilinear_resize(pixels, size), brute_resize(pixels, size))


def test_photo_set_of_every_kind_of_file(spark):
    rng = np.random.default_rng(1)
    colour, alpha, grey = (rng.integers(0, 256, (6, 11, n), dtype=np.uint8) for n in (3, 4, 1))
    whole = png(colour, 2)
    contents = {"train/9/colour.jpg": whole, "train/10/alpha.png": png(alpha, 6), "validation/9/grey.png": png(grey, 0),
                "train/9/empty.jpg": b"", "train/9/noise.jpg": b"\1\2\3" * 50, "train/9/cut.png": whole[:-30], "train/11/head.png": whole[:24]}
    rows = [(f"file:/made up/set/{name}", len(data), data) for name, data in contents.items()]
    photos, broken = photo_set(spark.createDataFrame(rows, "path string, length long, content binary"), 8)
    got = {r["path"].rsplit("/", 1)[1]: r for r in photos.collect()}
    assert {n: (r["split"], r["label"], r["class_index"], r["height"], r["width"]) for n, r in got.items()} == {
        "colour.jpg": ("train", "9", 2, 6, 11), "alpha.png": ("train", "10", 0, 6, 11), "grey.png": ("validation", "9", 2, 6, 11)}
    for name, pixels in (("colour.jpg", colour), ("alpha.png", alpha[:, :, :3]), ("grey.png", grey.repeat(3, 2))):
        assert np.allclose(np.reshape(got[name]["pixels"], (8, 8, 3)), brute_resize(pixels.astype(float), 8), atol=0.01)
    assert {r["path"].rsplit("/", 1)[1] for r in broken.collect()} == {"empty.jpg", "noise.jpg", "cut.png", "head.png"}


def test_every_format_decodes_to_the_same_pixels(spark):
    """The bitmap, PNG and grey files are made up for the test."""
    rgb = np.random.default_rng(2).integers(0, 256, (3, 4, 3), dtype=np.uint8)
    bgr = rgb[:, :, ::-1]
    bitmap = struct.pack("<2sIHHI", b"BM", 54 + 36, 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, 4, 3, 1, 24, 0, 36, 0, 0, 0, 0) + bgr[::-1].tobytes()
    contents = {"a.jpg": bitmap, "b": png(rgb, 2), "grey": png(rgb[:, :, :1], 0), "cut": png(rgb, 2)[:-20], "noise": b"xyz", "none": b""}
    files = spark.createDataFrame([(n, len(c), c) for n, c in contents.items()], "path string, length long, content binary")
    got = {r["path"]: tuple(r)[1:] for r in decode_by_content(files).collect()}
    whole, failed = (3, 4, 3, bgr.tobytes(), True), (-1, -1, -1, b"", False)
    assert got == {"a.jpg": whole, "b": whole, "grey": (3, 4, 3, rgb[:, :, :1].repeat(3, 2).tobytes(), True), "cut": failed, "noise": failed}


def test_every_file_is_a_photo_or_reported(spark, sf001, tmp_path):
    photos = images.image_folder_dataset(spark, sf001, 20, str(tmp_path)).select("path", F.size("pixels").alias("n"), "class_index", "label")
    rows, broken = photos.collect(), spark.read.parquet(f"{tmp_path}/undecodable")
    everything = spark.read.parquet(f"{sf001}/folder_images.parquet").select("path")
    assert sorted([r["path"] for r in rows] + [r["path"] for r in broken.collect()]) == sorted(r["path"] for r in everything.collect())
    assert {r["n"] for r in rows} == {1200}


def test_csv_files_keep_every_value(spark, tmp_path):
    texts = ["", None, " ", '"', '""', "\\", '\\"', "a,b", "a\nb", "a\r\nb", "\r", "\n", "\t x \t", ' "q" ', "é🙂", "#x", "null", "'", "a\\", "﻿", "x\r"]
    rows = [(i, t, t, None, 1, None, -5, 3, t, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, PRODUCT_REVIEW_SCHEMA)
    write_exact_csv(table.repartition(3), f"{tmp_path}/csv")
    loaded = read_exact_csv(spark, f"{tmp_path}/csv", PRODUCT_REVIEW_SCHEMA)
    assert sorted(map(tuple, loaded.collect())) == rows


def test_csv_with_another_header_is_an_error(spark, tmp_path):
    (tmp_path / "x.csv").write_text("Id,Other\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_exact_csv(spark, str(tmp_path), PRODUCT_REVIEW_SCHEMA).collect()
