"""Print tables of any length with bounded memory usage."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

_PAGE_ROWS = 1000
_MAX_PAD_WIDTH = 48


def iter_text_rows(df: DataFrame) -> Iterator[tuple[str, ...]]:
    """Iterate over rows in order with values cast to strings, fetching one partition at a time."""
    string_cols = (
        coalesce(col(name).cast("string"), lit("None")) for name in df.columns
    )
    return df.select(*string_cols).toDF(*df.columns).toLocalIterator()


def print_rows(header: Sequence[str], rows: Iterable[Sequence[str]]) -> None:
    """Print a table with columns aligned per page. Values are never truncated."""
    rows, page = iter(rows), [header]
    while page := page + list(islice(rows, _PAGE_ROWS)):
        widths = (min(max(map(len, column)), _MAX_PAD_WIDTH) for column in zip(*page))
        row_format = " | ".join(f"{{:<{width}}}" for width in widths)
        print("\n".join(row_format.format(*row).replace("\n", r"\n") for row in page))
        page = []
