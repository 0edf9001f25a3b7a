import struct

import numpy as np
import pytest

from grainline.operators.rasters import summarise_gray_strips
from grainline.plans.gray_rasters import write_gray_rasters
from grainline.sources.decoding import decode_first_strip
from grainline.sources.tables import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.picture_files import bmp, jpeg, noise, png, tiff

GRAY, GRAY_ALPHA, RGB, RGBA = (noise(9, 11, channels) for channels in (1, 2, 3, 4))
RGB_16BIT = RGB.astype(np.uint16) * 256 + noise(9, 11, 3, seed=1)
PALETTE = noise(256, 1, 3)[:, 0]
CMYK_AS_RGB = np.rint((255 - RGBA[:, :, :3]) * (1 - RGBA[:, :, 3:] / 255))
JPEG_BLOCK_VALUES = noise(2, 2)[:, :, 0]
JPEG_GRAY = np.kron(JPEG_BLOCK_VALUES, np.ones((8, 8)))[:9, :11] / 255

DECODABLE_FILES = {
    "gray png": (png(GRAY), brute_force.to_grayscale(GRAY)),
    "rgb png": (png(RGB), brute_force.to_grayscale(RGB)),
    "rgba png": (png(RGBA), brute_force.to_grayscale(RGBA)),
    "gray and alpha png": (
        png(GRAY_ALPHA),
        brute_force.to_grayscale(GRAY_ALPHA[:, :, [0, 0, 0, 1]]),
    ),
    "16-bit gray png": (
        png(RGB_16BIT[:, :, :1]),
        brute_force.to_grayscale(RGB_16BIT[:, :, :1], full=65535),
    ),
    "16-bit rgb png": (png(RGB_16BIT), brute_force.to_grayscale(RGB_16BIT, full=65535)),
    "palette png": (
        png(GRAY, PALETTE),
        brute_force.to_grayscale(PALETTE[GRAY[:, :, 0]]),
    ),
    "interlaced png": (png(RGB, interlaced=True), brute_force.to_grayscale(RGB)),
    "png with a gamma": (
        png(GRAY, extra=b"gAMA" + struct.pack(">I", 20000)),
        brute_force.to_grayscale(GRAY),
    ),
    "png with a transparent level": (
        png(GRAY, extra=b"tRNS\0" + GRAY[0, 0].tobytes()),
        brute_force.to_grayscale(GRAY),
    ),
    "single pixel": (png(GRAY[:1, :1]), brute_force.to_grayscale(GRAY[:1, :1])),
    "bmp": (bmp(RGB), brute_force.to_grayscale(RGB)),
    "little-endian tiff": (tiff(GRAY), brute_force.to_grayscale(GRAY)),
    "big-endian tiff": (tiff(GRAY, order=">"), brute_force.to_grayscale(GRAY)),
    "rgba tiff": (tiff(RGBA), brute_force.to_grayscale(RGBA)),
    "compressed tiff": (tiff(RGB, deflate=True), brute_force.to_grayscale(RGB)),
    "two-page tiff": (tiff(GRAY, noise(3, 3)), brute_force.to_grayscale(GRAY)),
    "cmyk tiff": (tiff(RGBA, cmyk=True), brute_force.to_grayscale(CMYK_AS_RGB)),
    "jpeg": (jpeg(JPEG_BLOCK_VALUES, 9, 11), JPEG_GRAY),
    "cmyk jpeg": (
        jpeg(255 - RGBA[:1, :1], 3, 3),
        np.tile(brute_force.to_grayscale(CMYK_AS_RGB[:1, :1]), (3, 3)),
    ),
    # Deliberately truncated files whose pixel data is still intact.
    "png without its end": (png(GRAY)[:-12], brute_force.to_grayscale(GRAY)),
    "png without its checksums": (png(GRAY)[:-20], brute_force.to_grayscale(GRAY)),
    "bmp without its last padding": (bmp(RGB)[:-3], brute_force.to_grayscale(RGB)),
    "jpeg without its end": (jpeg(JPEG_BLOCK_VALUES, 9, 11)[:-2], JPEG_GRAY),
    "png with a trailer": (
        png(GRAY) + b"made-up trailing bytes",
        brute_force.to_grayscale(GRAY),
    ),
}

# All of these files are deliberately corrupt.
UNDECODABLE_FILES = {
    "null": None,
    "empty": b"",
    "text": b"BMI report",
    "zeros": bytes([0, 0, 8, 1, 255]),
    "png signature alone": png(GRAY)[:8],
    "png without its last pixel": png(GRAY)[:-21],
    "bmp without its last pixel": bmp(RGB)[:-4],
    "tiff without its last pixel": tiff(GRAY)[:-1],
    "jpeg cut in its headers": jpeg(JPEG_BLOCK_VALUES, 9, 11)[:80],
    "jpeg cut in its pixels": jpeg(JPEG_BLOCK_VALUES, 9, 11)[:-5],
    "tiff of absurd depth": tiff(RGB).replace(
        struct.pack("<4H", 8, 8, 8, 8), struct.pack("<4H", 8, 8, 62, 8)
    ),
    "png of absurd width": png(GRAY)[:16]
    + struct.pack(">II", 2**31 - 1, 9)
    + png(GRAY)[24:],
    "png of absurd height": png(GRAY)[:16]
    + struct.pack(">II", 11, 2**31 - 1)
    + png(GRAY)[24:],
}


def make_files_df(spark, contents: dict):
    return create_local_df(
        spark, contents.items(), "file_path string, file_bytes binary"
    )


@pytest.fixture(scope="module")
def all_files(spark):
    return make_files_df(
        spark,
        {name: content for name, (content, _) in DECODABLE_FILES.items()}
        | UNDECODABLE_FILES,
    )


@pytest.fixture(scope="module")
def rasters(all_files, tmp_path_factory):
    return write_gray_rasters(all_files, str(tmp_path_factory.mktemp("rasters")))


@pytest.fixture(scope="module")
def decoded(rasters):
    return {row.file_path: row for row in rasters.collect()}


@pytest.mark.parametrize("name", DECODABLE_FILES)
def test_files_decode_to_expected_grayscale(decoded, name):
    expected = DECODABLE_FILES[name][1]
    assert (decoded[name].height, decoded[name].width) == expected.shape
    assert decoded[name].gray == pytest.approx(expected.ravel(), abs=1e-12)


@pytest.mark.parametrize("name", UNDECODABLE_FILES)
def test_corrupt_files_decode_to_null_without_raising(decoded, name):
    assert (decoded[name].height, decoded[name].gray) == (None, None)


def encode_with_imageio(
    spark, content: bytes, file_format: str, compression: str, progressive: bool
) -> bytes:
    io = spark._jvm.java.io
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(io.ByteArrayInputStream(content))
    buffer = io.ByteArrayOutputStream()
    writer = imageio.ImageIO.getImageWritersByFormatName(file_format).next()
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    options = writer.getDefaultWriteParam()
    options.setCompressionMode(imageio.ImageWriteParam.MODE_EXPLICIT)
    options.setCompressionType(compression)
    options.setCompressionQuality(1.0)
    if progressive:
        options.setProgressiveMode(imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


def test_additional_compression_formats_round_trip(spark, folder):
    variants = [
        ("gif", "LZW", False),
        ("tiff", "LZW", False),
        ("tiff", "PackBits", False),
    ]
    variants += [("jpeg", "JPEG", False), ("jpeg", "JPEG", True)]
    contents = {
        str(variant): encode_with_imageio(spark, png(RGB), *variant)
        for variant in variants
    }
    for row in write_gray_rasters(make_files_df(spark, contents), folder).collect():
        error = np.abs(
            np.array(row.gray) - brute_force.to_grayscale(RGB).ravel()
        ).mean()
        assert error < (0.05 if row.format == "jpeg" else 1e-12), row.file_path


def test_randomly_corrupted_files_do_not_fail_job(spark):
    rng = np.random.default_rng(0)
    corrupted_files = {}
    for name, (content, _) in DECODABLE_FILES.items():
        for trial in range(200):
            mutated = np.frombuffer(content, np.uint8).copy()
            mutated[rng.integers(min(len(content), 150), size=2)] = rng.choice(
                [0, 1, 16, 127, 255], 2
            )
            corrupted_files[f"{name} {trial}"] = mutated.tobytes()
    decoded_df = decode_first_strip(make_files_df(spark, corrupted_files), packed=True)
    assert (
        0
        < decoded_df.filter("height IS NULL").count()
        < decoded_df.count()
        == len(corrupted_files)
    )


def test_strip_decoding_matches_whole_image_decoding(all_files, rasters, folder):
    strips_df = write_gray_rasters(all_files, folder, max_pixels=25)
    assert strips_df.filter("file_path = 'bmp'").count() == 5
    assert_same_rows(
        summarise_gray_strips(strips_df, "file_path"),
        summarise_gray_strips(rasters, "file_path"),
    )


def test_large_images_are_not_treated_as_corrupt(spark):
    single_strip_tiff = tiff(np.zeros((12_000, 12_000, 1), np.uint8), deflate=True)
    wide_png = png(noise(1, (1 << 22) + 1))
    contents = {
        "one strip": single_strip_tiff,
        "wide": wide_png,
        "cut": wide_png[:-1000],
    }
    decoded_df = decode_first_strip(make_files_df(spark, contents), packed=True).select(
        "file_path", "height", "width"
    )
    assert sorted(decoded_df.collect()) == [
        ("cut", None, None),
        ("one strip", 12_000, 12_000),
        ("wide", 1, (1 << 22) + 1),
    ]
