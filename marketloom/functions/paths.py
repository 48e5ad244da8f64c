"""Extract metadata that data providers encode in folder and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.columns import ColumnOrName


def get_folder_at_level(path: ColumnOrName, level: int) -> Column:
    """Return the folder name at the one-based ``level`` of a relative path, or '' if the path is too shallow."""
    return F.regexp_extract(path, rf"\A(?:[^/]*/){{{level - 1}}}([^/]*)/", 1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
