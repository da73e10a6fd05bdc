"""URL parsing expressions. Unlike `parse_url`, these accept any string, even a malformed URL."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_extract, substring_index

_SCHEME = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?"
_AUTHORITY = _SCHEME + r"//([^/?#]*)"
_PATH = _SCHEME + r"(?://[^/?#]*)?([^?#]*)"


def url_domain(url: Column | str) -> Column:
    """Return the lowercased authority, including user info, port and `www.`, or '' if absent."""
    return lower(regexp_extract(url, _AUTHORITY, 1))


def url_file(url: Column | str) -> Column:
    """Return the last path segment, without parameters, query or fragment."""
    segment = substring_index(regexp_extract(url, _PATH, 1), "/", -1)
    return substring_index(segment, ";", 1)


def file_stem(filename: Column | str) -> Column:
    """Return the file name up to its first dot. This is the id used to index a photo."""
    return substring_index(filename, ".", 1)


def dataset_url(base_url: str, date_path: Column | str) -> Column:
    """Return the URL of a dataset's summary page."""
    return concat(lit(f"{base_url}/summary/"), date_path, lit("/"))
