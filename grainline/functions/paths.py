"""Column expressions for parsing delivered file paths of the form ``drop/folder/name``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folders of scans with and without a tumor.
POSITIVE_FOLDER = "yes"
LABEL_FOLDERS = (POSITIVE_FOLDER, "no")
# Supported image file extensions, matched case-insensitively.
IMAGE_SUFFIXES = ("jpg", "jpeg", "png", "bmp", "tif", "tiff")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def stem(name: Column | str) -> Column:
    """Return the file name without its last extension. A leading or trailing dot does not start an extension."""
    return F.regexp_replace(name, r"(?s)(?<=.)\.[^.]+\z", "")


def suffix(name: Column | str) -> Column:
    """Return the last extension in lowercase without the dot, or an empty string if there is none."""
    return F.lower(F.regexp_extract(name, r"(?s)(?<=.)\.([^.]+)\z", 1))


def extract_label_folder(path: Column | str) -> Column:
    """Return ``yes`` or ``no`` for a file directly under a delivery's label folder, otherwise null."""
    segments = F.split(path, "/")
    folder = F.get(segments, 1)
    return F.when((F.size(segments) == 3) & folder.isin(*LABEL_FOLDERS), folder)


def is_labelled_image(path: Column | str) -> Column:
    return extract_label_folder(path).isNotNull() & suffix(file_name(path)).isin(
        *IMAGE_SUFFIXES
    )


def label_from_path(path: Column | str) -> Column:
    """Return 1 for a file in the tumor folder and 0 for a file in the no-tumor folder."""
    return (extract_label_folder(path) == POSITIVE_FOLDER).cast("int")
