"""Column expressions for links and arrays of links."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    get,
    size,
    split,
    when,
)

from residua.functions.values import remove_characters


def url_segment(href: Column, index: int = 4) -> Column:
    """Return the slash-separated segment at ``index`` (the product name by default), or null if out of range."""
    return get(split(href, "/", index + 2), index)


def find_new_links(links: Column, previous_links: Column) -> Column:
    """Return the links not in ``previous_links``, preserving order and duplicates.

    Returns an empty array if ``previous_links`` is null, since there is no baseline to compare with.
    """
    has_duplicates = size(array_distinct(links)) < size(links)
    return (
        when(previous_links.isNull() | (links == previous_links), array())
        .when(
            has_duplicates,
            F.filter(links, lambda link: ~array_contains(previous_links, link)),
        )
        .otherwise(array_except(links, previous_links))
    )


def parse_printed_links(text: Column) -> Column:
    """Parse links from a stringified list such as ``['a', 'b']``. Malformed lists are not repaired."""
    return array_remove(split(remove_characters(text, "[]'"), ", "), "")
