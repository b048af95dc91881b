"""Column expressions for parsing image URLs and file names.

Catalog URLs contain spaces and other characters that `parse_url` rejects, so regular expressions are used instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_substr,
    rtrim,
    substring_index,
)

DEFAULT_IMAGE_EXTENSION = ".jpg"

URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
URL_HOST_PATTERN = r"://([^/:?#]*)"
# Matches the last dot, unless it is the first character, followed by at most four characters.
SHORT_EXTENSION_PATTERN = r"(?<!\A)\.[^.]{0,4}\z"
NUMERIC_STEM_PATTERN = r"\A[0-9]++(?=(?:\.[^.]*)?\z)"


def url_basename(url: Column) -> Column:
    """Return the last '/'-separated segment, ignoring trailing slashes and keeping any query and fragment."""
    return substring_index(rtrim(url, lit("/")), "/", -1)


def url_extension(url: Column) -> Column:
    """Return the extension of the URL path, preserving case, or '.jpg' if it is missing or implausibly long."""
    last_segment = substring_index(regexp_extract(url, URL_PATH_PATTERN, 1), "/", -1)
    file_name = ltrim(substring_index(last_segment, ";", 1), lit("."))
    return coalesce(
        regexp_substr(file_name, lit(SHORT_EXTENSION_PATTERN)),
        lit(DEFAULT_IMAGE_EXTENSION),
    )


def url_host(url: Column) -> Column:
    """Return the lowercase host without the port, or '' if the value is not a URL."""
    return lower(regexp_extract(url, URL_HOST_PATTERN, 1))


def image_file_name(sample_id: Column, url: Column) -> Column:
    """Build the file name of a product's stored image from its id and the URL's extension."""
    return concat(sample_id.cast("string"), url_extension(url))


def id_from_file_name(file_name: Column) -> Column:
    """Parse the product id from an image file name; null unless the stem is ASCII digits that fit in a bigint."""
    return regexp_substr(file_name, lit(NUMERIC_STEM_PATTERN)).try_cast("bigint")
