"""Column expressions for file names and file contents."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, col, concat, decode, encode, lit, split

# Maps bytes to characters one-to-one, so string functions can split binary data losslessly.
_BYTE_CHARSET = "ISO-8859-1"


def is_exportable(path_col: str = "file_path", suffix: str = ".json") -> Column:
    """Check whether the path is a top-level file ending in ``suffix`` (case-sensitive)."""
    return col(path_col).endswith(suffix) & ~col(path_col).contains("/")


def object_url(base_url: str, container: str, name: Column) -> Column:
    """Build ``base_url/container/name`` without URL encoding; null if ``name`` is null."""
    if not base_url or not container:
        raise ValueError("an object URL needs a store address and a container")
    return concat(lit(f"{base_url.rstrip('/')}/{container}/"), name)


def split_lines(content: Column) -> Column:
    """Split binary content on LF into non-empty lines, to explode and pass to ``line_bytes``."""
    return array_remove(split(decode(content, _BYTE_CHARSET), "\n"), "")


def split_lines_keep_ends(content: Column) -> Column:
    """Like ``split_lines``, but keep each LF so the lines concatenate to the original content."""
    return split(decode(content, _BYTE_CHARSET), "(?<=\n)")


def line_bytes(piece: Column) -> Column:
    """Return the original bytes of a line from ``split_lines``, even if they are invalid UTF-8."""
    return encode(piece, _BYTE_CHARSET)
