"""Column selection by header name for records from files with differing headers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    get,
    lit,
    transform,
    when,
)

from roadrisk.functions.columns import bind_once


@dataclass(frozen=True)
class SheetLayout:
    """The columns to select from a sheet. Source column order and extra columns are ignored.

    ``columns`` maps header text to output name. A file missing any ``required`` header is invalid; other missing
    columns are null. ``tidy`` normalizes each header cell before matching.
    """

    columns: Mapping[str, str]
    required: Iterable[str] = ()
    tidy: Callable[[Column], Column] | None = None

    @classmethod
    def named(
        cls,
        *names: str,
        required: Iterable[str] = (),
        tidy: Callable[[Column], Column] | None = None,
    ) -> SheetLayout:
        """Create a layout that uses the header names as output column names."""
        return cls({name: name for name in names}, required, tidy)

    def positions(self, header: Column) -> Column:
        """Return the 0-based position of each expected column in ``header``, or -1 if it is missing."""
        expected_headers = lit(list(self.columns))

        def find_positions(names: Column) -> Column:
            return transform(
                expected_headers,
                lambda name: (array_position(names, name) - 1).cast("int"),
            )

        return bind_once(
            transform(header, self.tidy) if self.tidy else header, find_positions
        )

    def problem(self, positions: Column) -> Column:
        """Return an error message listing the missing required headers in sorted order, or null if there are none."""
        expected_headers = list(self.columns)
        names = (
            when(positions[expected_headers.index(name)] < 0, name)
            for name in sorted(self.required)
        )
        missing = concat_ws(", ", *names)
        return when(missing != "", concat(lit("missing columns: "), missing))

    def pick(self, cells: Column, positions: Column) -> dict[str, Column]:
        """Return the selected cells of a record, keyed by output column name."""
        return {
            name: get(cells, positions[index])
            for index, name in enumerate(self.columns.values())
        }
