"""Folder-labelled photo sets as training data: decode, label, number and resize."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.operators.images import DECODED_SCHEMA, decode_images
from labelflow.operators.labels import base_name, text_sorted_index
from labelflow.session import cut_lineage, remove_step, step_dir
from labelflow.sources.files import write_loose_files

PHOTOS_AT_ONCE = 16


def bilinear_resize(pixels: np.ndarray, size: int) -> np.ndarray:
    """``pixels`` (rows, columns, channels) at ``size`` x ``size``, neither smoothed nor rounded.

    An output pixel lies between source pixels at ``(r + 0.5) * rows / size - 0.5``, and in
    the same way for columns, moved into the image where it would fall outside."""

    def between(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.clip((np.arange(size) + 0.5) * n / size - 0.5, 0, n - 1)
        low = np.floor(at).astype(int)
        return low, np.minimum(low + 1, n - 1), at - low

    above, below, down = between(pixels.shape[0])
    left, right, across = between(pixels.shape[1])
    rows = pixels[above] * (1 - down)[:, None, None] + pixels[below] * down[:, None, None]
    return rows[:, left] * (1 - across)[:, None] + rows[:, right] * across[:, None]


def _rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Red, green and blue of an image as Spark decodes it: grey, or blue first with or without alpha."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return pixels.repeat(3, 2) if channels == 1 else pixels[:, :, 2::-1]


def resized_pixels(images: DataFrame, size: int) -> DataFrame:
    """``images`` with ``data`` and ``n_channels`` replaced by ``pixels``: ``size * size * 3``
    values from 0 to 255, row by row, red, green and blue of each pixel."""
    names = [c for c in images.columns if c not in ("data", "n_channels")]

    def resize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PHOTOS_AT_ONCE):
                batch = whole.slice(at, PHOTOS_AT_ONCE)
                source = zip(*(batch.column(c).to_pylist() for c in ("data", "height", "width", "n_channels")), strict=True)
                flat = np.concatenate([bilinear_resize(_rgb(*image).astype(float), size).astype(np.float32).ravel() for image in source])
                offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * size * size * 3)
                pixels = pa.ListArray.from_arrays(offsets, pa.array(flat))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pixels], [*names, "pixels"])

    schema = images.select(*names, F.array(F.lit(0.0).cast("float")).alias("pixels")).schema
    return images.mapInArrow(resize, schema)


def decoded_photos(files: DataFrame) -> DataFrame:
    """``path``, ``height``, ``width``, ``n_channels`` and ``data`` of the JPEG, PNG and bitmap
    files in ``files`` (``path``, ``length`` and ``content``, as a binary-file scan returns them).

    Spark's image source decodes them by their bytes, whatever their names say.  It reads
    files only, so the contents are laid out in a folder of their own for the time being.
    Files without a complete image give no row.
    """
    spark = files.sparkSession
    # A JPEG or PNG file that was cut short decodes in part; its end mark is missing.
    start, end = F.hex(F.substring("content", 1, 4)), F.hex(F.expr("right(content, 1024)"))
    cut = (start.startswith("FFD8") & ~end.contains("FFD9")) | ((start == "89504E47") & ~end.contains("49454E44"))
    named = files.where((F.col("length") > 0) & ~cut).withColumn("name", F.md5("path"))
    folder = step_dir(spark, "photos")
    written = write_loose_files(named.withColumn("rel", F.concat_ws("/", F.substring("name", 1, 3), "name")), folder, "rel")
    if not written.agg(F.count("*")).first()[0]:
        return spark.createDataFrame([], "path string, height int, width int, n_channels int, data binary")
    reader = spark.read.format("image").option("recursiveFileLookup", True)
    images = reader.option("dropInvalid", True).option("ignoreCorruptFiles", True).load(folder)
    images = images.select(base_name("image.origin").alias("name"), "image.height", "image.width", F.col("image.nChannels").alias("n_channels"), "image.data")
    decoded = cut_lineage(images.join(named.select("name", "path"), "name").drop("name"), "decoded")
    remove_step(spark, folder)
    return decoded.select("path", "height", "width", "n_channels", "data")


def decode_by_content(files: DataFrame) -> DataFrame:
    """JPEG, PNG and bitmap files of ``files`` as :func:`~labelflow.operators.images.decode_images`
    returns them: three channels, blue first, and ``valid = false`` for a file without a complete image."""
    start = F.hex(F.substring("content", 1, 4))
    is_photo = F.coalesce(start.startswith("FFD8") | (start == "89504E47"), F.lit(False))

    def three_channels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PHOTOS_AT_ONCE):
                batch = whole.slice(at, PHOTOS_AT_ONCE)
                source = zip(*(batch.column(c).to_pylist() for c in ("data", "height", "width", "n_channels")), strict=True)
                data = pa.array([_rgb(*image)[:, :, ::-1].tobytes() for image in source], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("path", "height", "width")), data], ["path", "height", "width", "data"])

    photos = files.where(is_photo & (F.col("length") > 0))
    found = decoded_photos(photos)
    pixels = found.mapInArrow(three_channels, "path string, height int, width int, data binary")
    pixels = pixels.select("path", "height", "width", F.lit(3).alias("n_channels"), "data", F.lit(True).alias("valid"))
    # Without its content, a file counts as one that cannot be decoded.
    broken = photos.select("path", F.lit(None).cast("binary").alias("content")).join(found.select("path"), "path", "left_anti")
    return decode_images(files.where(~is_photo)).unionByName(pixels).unionByName(decode_images(broken)).to(DECODED_SCHEMA)


def photo_set(files: DataFrame, size: int = 160) -> tuple[DataFrame, DataFrame]:
    """The photos of a set laid out as <split>/<class>/<file>, as training rows, and the
    ``path`` and ``length`` of the files without a complete image.

    Rows have ``path``, ``split``, ``label``, ``class_index`` (the place of the label among
    all class folders sorted as text, from 0), ``height`` and ``width`` before resizing, and
    ``pixels`` (see :func:`resized_pixels`).  Grey images get three equal channels, and alpha is
    dropped.  ``files`` is as in :func:`decoded_photos`.
    """
    decoded = decoded_photos(files)
    folder = lambda depth: F.element_at(F.split("path", "/"), -depth)
    classes = text_sorted_index(files.select(folder(2).alias("label")), "label", "_name", "class_index").drop("_name")
    labelled = decoded.withColumns({"split": folder(3), "label": folder(2)}).join(classes, "label")
    photos = resized_pixels(labelled.select("path", "split", "label", "class_index", "height", "width", "n_channels", "data"), size)
    return photos, files.select("path", "length").join(decoded.select("path"), "path", "left_anti")
