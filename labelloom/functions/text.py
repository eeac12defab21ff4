"""Column expressions for label strings and image paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_FOLDER = "train"
TEST_FOLDER = "test"
IMAGE_EXTENSION = ".jpg"


def split_codes(labels: Column | str) -> Column:
    """Split a label string into class codes, keeping order and duplicates. Null or blank input gives an empty array."""
    return F.regexp_extract_all(F.coalesce(labels, F.lit("")), F.lit(r"\S+"), 0)


def join_codes(codes: Column | str) -> Column:
    """Join class codes into a space-separated label string, which is empty (never null) if there are no codes."""
    return F.concat_ws(" ", codes)


def build_image_path(folder: str, image_id: Column | str = "image_id") -> Column:
    """Build the expected file path of an image."""
    return F.concat(F.lit(f"{folder}/"), image_id, F.lit(IMAGE_EXTENSION))


def extract_folder(file_path: Column | str = "file_path") -> Column:
    """Extract the top-level folder from an image path."""
    return F.substring_index(file_path, "/", 1)


def extract_image_id(file_path: Column | str = "file_path") -> Column:
    """Extract the image id (the file name without its extension) from an image path."""
    file_name = F.substring_index(file_path, "/", -1)
    return F.left(file_name, F.length(file_name) - len(IMAGE_EXTENSION))
