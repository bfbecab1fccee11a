"""File layouts for the three daily feeds and schemas for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

DAY = "business_date"

TEXT = "string"
INTEGER = "bigint"
AMOUNT = "decimal(19,4)"
TOTAL = "decimal(38,4)"


@dataclass(frozen=True)
class Feed:
    """Layout of a headerless delimited file with positional fields.

    Fields are strings unless overridden in ``types``. ``checks`` maps each rejection reason,
    in order of precedence, to the fields it applies to.
    """

    name: str
    table: str
    separator: str
    extension: str
    staged_name: str
    fields: tuple[str, ...]
    types: Mapping[str, str]
    checks: Mapping[str, tuple[str, ...]]

    def type_of(self, field: str) -> str:
        return self.types.get(field, TEXT)

    @property
    def table_schema(self) -> str:
        """DDL schema of the loaded feed: row position, business date, then the file's fields."""
        fields_ddl = ", ".join(
            f"{field} {self.type_of(field)}" for field in self.fields
        )
        return f"row_pos bigint, {DAY} date, {fields_ddl}"


ORDERS = Feed(
    name="orders",
    table="order_feed",
    separator="\t",
    extension=".TXT",
    staged_name="IPS_DAILY_NO_LINE_NUM.TXT",
    fields=(
        "ordnum",
        "otype",
        "otypesra",
        "ponumber",
        "billto",
        "billtoname",
        "bcntry",
        "shipto",
        "shipname",
        "isbn",
        "title",
        "client",
        "qty",
        "ext",
        "price",
        "discount",
        "currenttyp",
        "rettyp",
        "linekey",
        "ingwhs",
        "st_name",
        "pdate",
    ),
    types={"qty": INTEGER, "ext": AMOUNT, "price": AMOUNT, "discount": AMOUNT},
    checks={"bad_qty": ("qty",), "bad_amount": ("ext", "price", "discount")},
)

MOVEMENTS = Feed(
    name="movements",
    table="movement_feed",
    separator=",",
    extension=".CDT",
    staged_name="IPS_INV.CDT",
    fields=(
        "pubnum",
        "filedate",
        "whs",
        "isbn10",
        "ups",
        "ean",
        "transcode",
        "qty",
        "each_unit",
        "dispcode",
        "linenum",
        "acttype",
        "fromloc",
    ),
    types={"ean": INTEGER, "qty": INTEGER},
    checks={"bad_qty": ("qty",), "bad_ean": ("ean",), "blank_whs": ("whs",)},
)

STOCK = Feed(
    name="stock",
    table="stock_feed",
    separator=",",
    extension=".CDP",
    staged_name="LOCKED.CDP",
    fields=(
        "f1",
        "fdate",
        "san",
        "isbn10",
        "f5",
        "isbn",
        "invcode",
        "qty",
        "column9",
        "column10",
        "column11",
        "column12",
        "column13",
    ),
    types={"qty": INTEGER},
    checks={"bad_qty": ("qty",)},
)

FEEDS = (ORDERS, MOVEMENTS, STOCK)

LOOKUP_SCHEMAS = {
    "account_crossref": "billto string, ssacct string",
    "item_master": "itemno string, item_desc string",
    "on_hand": "isbn string, ingoh bigint",
    "report_flags": "reportname string, data_flag string",
}
# These lookups may include a ``business_date`` column, in which case they hold daily snapshots.
DATED_LOOKUPS = ("on_hand",)

# For lines read from the filesystem, ``row_pos`` = file ID * LINES_PER_FILE + line number.
LINES_PER_FILE = 10**12

LISTING_SCHEMA = (
    "file_id bigint, folder string, file_name string, modified_at timestamp_ntz"
)
LINES_SCHEMA = "row_pos bigint, file_id bigint, raw_line binary"

TABLE_SCHEMAS = {
    **{feed.table: feed.table_schema for feed in FEEDS},
    "feed_files": LISTING_SCHEMA,
    "feed_lines": LINES_SCHEMA,
    **LOOKUP_SCHEMAS,
}
