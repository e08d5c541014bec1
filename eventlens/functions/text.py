"""Text predicates and message builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL suffixes of static resources that are not pages; compared case-sensitively
# at the very end of the URL, so '/a.CSS' and '/a.css?v=1' stay pages.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def is_page(url: str | Column, suffixes: tuple[str, ...] = STATIC_SUFFIXES) -> Column:
    """True for URLs that do not end in one of the static suffixes."""
    url = F.col(url) if isinstance(url, str) else url
    ends = [url.endswith(s) for s in suffixes]
    static = ends[0]
    for e in ends[1:]:
        static = static | e
    return ~static


def warning_text(template: str, *cols: Column) -> Column:
    """``format_string`` with the template's ``%s`` slots filled by columns."""
    return F.format_string(template, *cols)
