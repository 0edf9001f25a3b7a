"""Decode image files from a binary column inside the JVM.

Spark's ``image`` source only reads whole files from a file system, but images here come from
Parquet tables and request bodies. ``PictureDecoder.java`` exposes the same JDK readers as a SQL
UDF. It is compiled on first use with Janino, which ships with Spark, so no build step is needed.
"""

import hashlib
import io
import zipfile
from functools import cache
from importlib.resources import files

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum pixels per DataFrame row. Larger images are decoded in strips.
MAX_ROW_PIXELS = 1 << 22
# Maximum number of tasks that decode the strips of one file. Each task needs a copy of the file's bytes.
READERS_PER_FILE = 4
# Optional column with the zero-based page to decode. If it is absent, the first page is decoded.
PAGE_COLUMN = "page_no"

_DECODE_UDF_NAMES = {False: "grainline_decode", True: "grainline_decode_packed"}
_PAGE_COUNT_UDF_NAME = "grainline_count_pages"
_DECODE_RESULT_SCHEMA = (
    "format string, height int, width int, strip_rows int, channels int, max_sample int, "
    "samples {}, decode_ms double"
)
_registered_sessions: set[str] = set()


@cache
def _compile_decoder(context: SparkContext) -> tuple[object, bytes]:
    """Compile the decoder and return its class loader and a JAR of its classes for the executors."""
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook((files(__package__) / "PictureDecoder.java").read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(class_name.replace(".", "/") + ".class"),
                bytes(bytecode),
            )
    return compiler.getClassLoader(), jar_buffer.getvalue()


def _register_decoder_udfs(spark: SparkSession) -> None:
    java_session = spark._jsparkSession
    if java_session.sessionUUID() not in _registered_sessions:
        class_loader, jar_bytes = _compile_decoder(spark.sparkContext)
        constructor = class_loader.loadClass(
            "grainline.PictureDecoder"
        ).getConstructors()[0]
        java_session.addArtifact(
            jar_bytes,
            f"grainline-decoder-{hashlib.sha256(jar_bytes).hexdigest()[:12]}.jar",
        )
        for packed, udf_name in _DECODE_UDF_NAMES.items():
            constructor_args = spark.sparkContext._gateway.new_array(
                spark._jvm.Object, 1
            )
            constructor_args[0] = packed
            schema_ddl = _DECODE_RESULT_SCHEMA.format(
                "binary" if packed else "array<int>"
            )
            return_type = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(
                schema_ddl
            )
            java_session.udf().register(
                udf_name, constructor.newInstance(constructor_args), return_type
            )
        page_counter = class_loader.loadClass(
            "grainline.PictureDecoder$PageCounter"
        ).newInstance()
        java_session.udf().register(
            _PAGE_COUNT_UDF_NAME,
            page_counter,
            spark._jvm.org.apache.spark.sql.types.DataTypes.IntegerType,
        )
        _registered_sessions.add(java_session.sessionUUID())


def explode_pages(image_files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per page and add ``num_pages``. An unreadable file counts as one page."""
    _register_decoder_udfs(image_files_df.sparkSession)
    page_counts_df = image_files_df.withColumn(
        "num_pages", F.call_udf(_PAGE_COUNT_UDF_NAME, F.col("file_bytes"))
    )
    return page_counts_df.withColumn(
        PAGE_COLUMN, F.explode(F.sequence(F.lit(0), F.col("num_pages") - 1))
    )


def _with_decoded_strip(
    df: DataFrame, top: Column, max_pixels: int, packed: bool
) -> DataFrame:
    _register_decoder_udfs(df.sparkSession)
    page = F.col(PAGE_COLUMN) if PAGE_COLUMN in df.columns else F.lit(0)
    strip = F.call_udf(
        _DECODE_UDF_NAMES[packed], F.col("file_bytes"), page, top, F.lit(max_pixels)
    )
    # Use a generator so the UDF runs once per row; predicate pushdown would copy a projection into later filters.
    return df.select("*", F.inline(F.array(strip)))


def decode_first_strip(
    image_files_df: DataFrame, max_pixels: int = MAX_ROW_PIXELS, *, packed: bool = False
) -> DataFrame:
    """Decode ``file_bytes`` as PNG, JPEG, BMP, TIFF or GIF, detecting the format from the content.

    Adds ``format``, ``height``, ``width``, ``channels``, ``max_sample``, ``decode_ms`` and the
    ``samples`` of the top ``strip_rows`` pixel rows, which cover the whole image unless it exceeds
    ``max_pixels``. Corrupt files get only ``decode_ms``; files too large for memory also get ``format``.
    With ``packed``, samples are returned as bytes, which are opaque to SQL but much cheaper to build and transfer.
    """
    return _with_decoded_strip(image_files_df, F.lit(0), max_pixels, packed)


def decode_strips(
    image_files_df: DataFrame, key_col: str, max_pixels: int = MAX_ROW_PIXELS
) -> DataFrame:
    """Decode large images into one row per strip, with the strip's first pixel row in ``top``.

    ``image_files_df`` must have the ``height`` and ``strip_rows`` from ``decode_first_strip``. An image's
    strips are distributed round-robin over up to ``READERS_PER_FILE`` tasks. Unreadable strips have null samples.
    """
    height = F.col("height")
    strip_rows = F.col("strip_rows")
    top = F.col("top")
    start_offsets = F.slice(
        F.sequence(F.lit(0), height - 1, strip_rows), 1, READERS_PER_FILE
    )
    strips_df = (
        image_files_df.withColumn("top", F.explode(start_offsets))
        .repartition(key_col, top)
        .withColumn(
            "top", F.explode(F.sequence(top, height - 1, strip_rows * READERS_PER_FILE))
        )
        .drop("height", "strip_rows")
    )
    return _with_decoded_strip(strips_df, top, max_pixels, packed=False).drop(
        "file_bytes"
    )
