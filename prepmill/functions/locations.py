"""URL and file path parsing. Components are not decoded or case-folded, and missing ones are empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, regexp_extract, substring_index

_URL_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)\??([^#]*)#?(.*)"


def parse_url(url: Column) -> dict[str, Column]:
    """Split a URL into components. The scheme ends at the first `://`; without one, all components are empty."""
    names = ("scheme", "host", "path", "query", "fragment")
    return {
        name: regexp_extract(url, _URL_PATTERN, group)
        for group, name in enumerate(names, 1)
    }


def parse_path(path: Column) -> dict[str, Column]:
    """Split a path into components. A leading or trailing dot in the file name does not start a suffix."""
    name = substring_index(path, "/", -1)
    suffix = regexp_extract(name, r"(?s).(\.[^.]+)\z", 1)
    return {
        "parent": left(path, length(path) - length(name) - 1),
        "name": name,
        "suffix": suffix,
        "stem": left(name, length(name) - length(suffix)),
    }
