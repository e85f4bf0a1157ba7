"""Column expressions for parsing and rewriting object paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    left,
    length,
    lit,
    regexp_extract,
    split,
    try_element_at,
)


def literal_pattern(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def file_name(path: Column | str) -> Column:
    return element_at(split(path, "/"), -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last `/`, or an empty string if there is no `/`."""
    return left(path, length(path) - length(file_name(path)) - 1)


def ancestor_folder_name(path: Column | str, levels: int = 1) -> Column:
    """Return the name of the folder `levels` above the file, or null if the path is too short."""
    return try_element_at(split(path, "/"), lit(-levels - 1))


def extension(path: Column | str) -> Column:
    """Return the file extension with its dot; empty if the name has no dot or only a leading one."""
    return regexp_extract(file_name(path), r"(?s).(\.[^.]*+)\z", 1)


def rewrite_path(path: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply `replacements` sequentially, replacing the first occurrence of each substring."""
    result = col(path) if isinstance(path, str) else path
    for old, new in replacements.items():
        result = array_join(split(result, literal_pattern(old), 2), new)
    return result
