"""Sheets and bundles: string-only tables exported to the accounting system."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from daybook.frames import union_all
from daybook.functions.text import upload_format_sql
from daybook.operators.running import assign_range_blocks, with_preceding_aggregates
from daybook.operators.skew import find_skewed_groups
from daybook.schemas import DAY

# Sheet sort orders, as (primary, secondary) integer SQL expressions.
FILE_ORDER = ("row_pos", "0")
DOCUMENT_ORDER = ("order_id", "line_num")
TEXT_ORDER = ("0", "0")

# Column aliases for headers that are SQL reserved words.
_RESERVED_HEADERS = {"DESC": "desc_text", "COMMENT": "comment_text"}


@dataclass(frozen=True)
class Sheet:
    """A daily output file, defined by SQL expressions over ``rows``.

    ``where`` filters the rows. ``fields`` maps each header, in order, to its SQL expression,
    and ``quantity`` is the expression summed for the manifest's control total. A sheet without
    ``rows`` is always empty.
    """

    name: str
    fields: Mapping[str, str]
    rows: DataFrame | None = None
    where: str = "true"
    order: tuple[str, str] = FILE_ORDER
    quantity: str = "0"
    separator: str = ","
    has_header: bool = True

    @property
    def header_line(self) -> str:
        return self.separator.join(self.fields)

    @property
    def quantity_column(self) -> int | None:
        """Zero-based index of the ``quantity`` field, or None if it is not an output field."""
        field_exprs = list(self.fields.values())
        return (
            field_exprs.index(self.quantity) if self.quantity in field_exprs else None
        )

    def cells(self) -> list[str]:
        """Return the SQL expressions that format each field as a string."""
        dtypes = dict(self.rows.dtypes)
        return [
            upload_format_sql(expr, dtypes.get(expr, "string"))
            for expr in self.fields.values()
        ]


@dataclass(frozen=True)
class Bundle:
    """Sheets that are published and replaced together. A bundle without sheets is withdrawn."""

    name: str
    sheets: tuple[Sheet, ...] = ()
    skip_empty_days: bool = False

    @classmethod
    def of(cls, sheet: Sheet, skip_empty_days: bool = False) -> Bundle:
        """Create a bundle containing a single sheet."""
        return cls(sheet.name, (sheet,), skip_empty_days)


def get_sheets_with_data(bundles: Iterable[Bundle]) -> list[Sheet]:
    return [
        sheet for bundle in bundles for sheet in bundle.sheets if sheet.rows is not None
    ]


def render_sheet_lines(
    sheets: Sequence[Sheet], render: Callable[[Sheet], Column], *extra_cols: str
) -> DataFrame:
    """Render each sheet row as a ``line``, with its day, ``sheet`` and two sort keys."""

    def render_group(sheet_group: Sequence[Sheet]) -> DataFrame:
        line_exprs = [
            when(F.expr(f"sheet = '{sheet.name}'"), render(sheet))
            for sheet in sheet_group
        ]
        return _explode_by_sheet(sheet_group).select(
            DAY,
            "sheet",
            *extra_cols,
            _case_by_sheet(sheet_group, lambda sheet: sheet.order[0]).alias("major"),
            _case_by_sheet(sheet_group, lambda sheet: sheet.order[1]).alias("minor"),
            coalesce(*line_exprs).alias("line"),
        )

    return union_all(map(render_group, _group_by_source(sheets)))


def compute_sheet_totals(sheets: Sequence[Sheet]) -> DataFrame:
    """Compute ``row_count`` and ``qty_total`` per sheet and day, omitting days without rows."""
    quantities_df = union_all(
        _explode_by_sheet(sheet_group).select(
            DAY,
            "sheet",
            _case_by_sheet(sheet_group, lambda sheet: sheet.quantity).alias("quantity"),
        )
        for sheet_group in _group_by_source(sheets)
    )
    return quantities_df.groupBy(DAY, "sheet").agg(
        count("*").alias("row_count"), F.sum("quantity").alias("qty_total")
    )


def _group_by_source(sheets: Iterable[Sheet]) -> list[list[Sheet]]:
    groups: dict[int, list[Sheet]] = defaultdict(list)
    for sheet in sheets:
        groups[id(sheet.rows)].append(sheet)
    return list(groups.values())


def _explode_by_sheet(sheets: Sequence[Sheet]) -> DataFrame:
    """Emit each row once per matching sheet, so the shared source is scanned only once."""
    filtered_df = sheets[0].rows.filter(
        " OR ".join(f"({sheet.where})" for sheet in sheets)
    )
    names_sql = ", ".join(
        f"if({sheet.where}, '{sheet.name}', NULL)" for sheet in sheets
    )
    return filtered_df.selectExpr("*", f"explode(array({names_sql})) AS sheet").filter(
        "sheet IS NOT NULL"
    )


def _case_by_sheet(sheets: Sequence[Sheet], get_expr: Callable[[Sheet], str]) -> Column:
    cases = " ".join(
        f"WHEN '{sheet.name}' THEN bigint({get_expr(sheet)})" for sheet in sheets
    )
    return F.expr(f"CASE sheet {cases} END")


def stack_sheets(bundle: Bundle) -> DataFrame:
    """Union a bundle's sheets with fields as strings; columns missing from a sheet are null."""

    def format_sheet(sheet: Sheet) -> DataFrame:
        col_names = [
            _RESERVED_HEADERS.get(header, header.lower()) for header in sheet.fields
        ]
        cell_exprs = [
            f"{expr} AS {name}" for expr, name in zip(sheet.cells(), col_names)
        ]
        filtered_df = sheet.rows.filter(sheet.where)
        return filtered_df.selectExpr(
            f"'{sheet.name}' AS sheet", "row_pos", DAY, *cell_exprs
        )

    return union_all(map(format_sheet, get_sheets_with_data([bundle])))


def list_sheet_rows(bundles: Iterable[Bundle]) -> DataFrame:
    """Return each row with its row number in that day's sheet (``sheet_row``) and feed position.

    Used to trace a row rejected by the accounting import back to its feed line.
    """

    def render_row(sheet: Sheet) -> Column:
        return F.expr(f"array_join(array({', '.join(sheet.cells())}), '|', '')")

    keys = [DAY, "sheet"]
    order_cols = ["major", "minor"]
    lines_df = render_sheet_lines(get_sheets_with_data(bundles), render_row, "row_pos")
    blocks = []
    if find_skewed_groups(lines_df, keys):
        lines_df, blocks = assign_range_blocks(lines_df, [*keys, *order_cols])
    return with_preceding_aggregates(
        lines_df, keys, order_cols, blocks, before=(F.sum, lit(1))
    ).selectExpr(
        *keys, "zeroifnull(before) + 1 AS sheet_row", "row_pos", "line AS row_text"
    )
