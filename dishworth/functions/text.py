"""Column expressions for item ids, item text, word splitting and text chunking."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

WORD = r"[^ \t\n\x0B\f\r]+"


def item_id() -> Column:
    """Build the item id by concatenating city, zone, store and menu row with `_`."""
    sep = lit("_")
    return concat(
        "city", sep, "zone", sep, "store", sep, col("menu_row").cast("string")
    )


def item_text(missing_description: str = "", single_line: bool = True) -> Column:
    """Concatenate name and description with a space, returning null if the name is null."""
    text = concat("name", lit(" "), coalesce("description", lit(missing_description)))
    return replace(text, lit("\n"), lit(" ")) if single_line else text


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, preserving order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def pieces(text: Column | str, chunk_size: int) -> Column:
    """Split text into chunks of up to `chunk_size` code points. Empty text yields one chunk."""
    if chunk_size < 1:
        raise ValueError(f"a piece must hold at least one character, not {chunk_size}")
    # A regex needs only one pass, whereas a substring per chunk would rescan from the start.
    chunks = regexp_extract_all(text, lit(rf"(?s).{{1,{chunk_size}}}+"), 0)
    return when(octet_length(text) <= chunk_size, array(text)).otherwise(chunks)
