"""Output layouts for the upload bundles and extracts.

A document's header comes from line 1 of its order, not from an aggregate. If that line was
dropped or routed to another bundle, the details are exported without a header. Order ids restart
daily, so the join key between headers and details includes both the day and the id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from daybook.operators.sheets import (
    DOCUMENT_ORDER,
    FILE_ORDER,
    TEXT_ORDER,
    Bundle,
    Sheet,
)
from daybook.operators.stock import LOCKED_FIELDS
from daybook.rules import CREDIT, DAMAGE, REVIEW_COPY, SALE
from daybook.schemas import ORDERS, STOCK

NUMBERED_FEED = "IPS_DAILY.TXT"
SHORTFALL_FILE = "ING_Transfers.csv"

# Mappings from the accounting import's headers to staged columns.
ORDER_HEADER = {
    "ORDUNIQ": "order_id",
    "ORDNUMBER": "ordnum",
    "CUSTOMER": "customer",
    "PONUMBER": "ponumber",
    "ORDDATE": "posted_on",
    "DESC": "rep_inv",
    "COMMENT": "traninfo",
    "POSTINV": "post",
}
SALE_DETAIL = {
    "ORDUNIQ": "order_id",
    "LINENUM": "line_num",
    "ITEM": "isbn",
    "LOCATION": "whs",
    "QTYORDERED": "qty",
    "PRIUNTPRC": "price",
    "DISCPER": "discount",
    "QTYSHIPPED": "repqty",
}
REVIEW_DETAIL = {
    "ORDUNIQ": "order_id",
    "LINENUM": "line_num",
    "ITEM": "isbn",
    "REVIEW": "review",
    "LOCATION": "whs",
    "QTYORDERED": "qty",
    "PRIUNTPRC": "price",
    "DISCPER": "discount",
    "QTYSHIPPED": "repqty",
}
CREDIT_HEADER = {
    "CRDUNIQ": "order_id",
    "ORDNUMBER": "ordnum",
    "CUSTOMER": "customer",
    "PONUMBER": "ponumber",
    "ORDDATE": "posted_on",
}
# The ledger posts every return to DAMAGE, regardless of its warehouse.
CREDIT_DETAIL = {
    "CRDUNIQ": "order_id",
    "LINENUM": "line_num",
    "ITEM": "isbn",
    "LOCATION": f"'{DAMAGE}'",
    "QTYRETURN": "qty",
    "PRIUNTPRC": "price",
    "DISCPER": "discount",
}

# Headers for the transfer file and the stock extracts.
TRANSFER_HEADERS = ("linenum", "Ean", "Fromloc", "Toloc", "Qty", "Ponum", "Qtyreq")
STOCK_HEADERS = (
    "F1",
    "Fdate",
    "San",
    "ISBN10",
    "F5",
    "ISBN",
    "Invcode",
    "QTY",
    "column9",
    "column10",
    "column11",
    "column12",
    "column13",
)

# Headers for the sheets that are always empty but required by the credit import.
OPTIONAL_FIELD_HEADERS = (
    "OPTFIELD",
    "VALUE",
    "TYPE",
    "LENGTH",
    "DECIMALS",
    "ALLOWNULL",
    "VALIDATE",
    "SWSET",
    "VALINDEX",
    "VALIFTEXT",
    "VALIFMONEY",
    "VALIFNUM",
    "VALIFLONG",
    "VALIFBOOL",
    "VALIFDATE",
    "VALIFTIME",
    "FDESC",
    "VDESC",
)
EMPTY_CREDIT_SHEETS = {
    "Credit_Debit_Detail_Serial_Nos": (
        "CRDUNIQ",
        "LINENUM",
        "SERIALNUMF",
        "DETAILNUM",
        "COST",
        "QTY",
    ),
    "Credit_Debit_Detail_Lot_Numbers": (
        "CRDUNIQ",
        "LINENUM",
        "LOTNUMF",
        "DETAILNUM",
        "EXPIRYDATE",
        "STKQTY",
        "QTY",
        "INVSTKQTY",
        "COST",
    ),
    "Crd_Dbn_Comments_Instructions": (
        "CRDUNIQ",
        "UNIQUIFIER",
        "DETAILNUM",
        "COINTYPE",
        "COIN",
    ),
    "Credit_Debit_Note_Opt_Fields": ("CRDUNIQ", *OPTIONAL_FIELD_HEADERS),
    "Credit_Debit_Detail_Opt_Fields": ("CRDUNIQ", "LINENUM", *OPTIONAL_FIELD_HEADERS),
}


def _build_header_and_detail(
    lines: DataFrame,
    condition: str,
    order: tuple[str, str],
    **layouts: Mapping[str, str],
) -> tuple[Sheet, Sheet]:
    header, detail = layouts.items()
    return (
        Sheet(*header, lines, f"{condition} AND line_num = 1", order),
        Sheet(*detail, lines, condition, order, quantity="qty"),
    )


def sales_bundle(lines: DataFrame) -> Bundle:
    """Build the sales order bundle from staged lines, in file order."""
    return _build_sales_bundle(lines, f"doc_type = '{SALE}'", FILE_ORDER)


def build_nightly_sales_bundle(lines: DataFrame) -> Bundle:
    """Build the nightly sales bundle, sorted by document, excluding null types and discounts."""
    not_null_filter = "otype IS NOT NULL AND discount IS NOT NULL"
    return _build_sales_bundle(
        lines, f"doc_type = '{SALE}' AND {not_null_filter}", DOCUMENT_ORDER
    )


def _build_sales_bundle(
    lines: DataFrame, condition: str, order: tuple[str, str]
) -> Bundle:
    sheets = _build_header_and_detail(
        lines, condition, order, Orders=ORDER_HEADER, Order_Details=SALE_DETAIL
    )
    return Bundle("SL_UPLOAD", sheets)


def review_bundle(lines: DataFrame) -> Bundle:
    """Build the order bundle for free review copies from staged lines, in file order."""
    condition = f"doc_type = '{REVIEW_COPY}'"
    layouts = {"RV_Header": ORDER_HEADER, "RV_Detail": REVIEW_DETAIL}
    return Bundle(
        "RV_UPLOAD", _build_header_and_detail(lines, condition, FILE_ORDER, **layouts)
    )


def credit_bundle(lines: DataFrame) -> Bundle:
    """Build the credit note bundle from staged lines, in file order."""
    condition = f"doc_type = '{CREDIT}'"
    layouts = {
        "Credit_Debit_Notes": CREDIT_HEADER,
        "Credit_Debit_Detail": CREDIT_DETAIL,
    }
    return Bundle(
        "CR_UPLOAD", _build_header_and_detail(lines, condition, FILE_ORDER, **layouts)
    )


def nightly_credit_bundle(lines: DataFrame) -> Bundle:
    """Build the nightly credit note bundle with all seven sheets, sorted by document."""
    condition = f"doc_type = '{CREDIT}'"
    layouts = {
        "Credit_Debit_Notes": CREDIT_HEADER,
        "Credit_Debit_Details": CREDIT_DETAIL,
    }
    data_sheets = _build_header_and_detail(lines, condition, DOCUMENT_ORDER, **layouts)
    empty_sheets = [
        Sheet(name, _map_headers_to_columns(headers))
        for name, headers in EMPTY_CREDIT_SHEETS.items()
    ]
    return Bundle("CR_UPLOAD", (*data_sheets, *empty_sheets))


def build_transfer_bundles(transfers: DataFrame) -> list[Bundle]:
    """Build the transfer file and the upload, which has the same rows with uppercase headers."""
    upload_fields = _map_headers_to_columns(
        tuple(header.upper() for header in TRANSFER_HEADERS)
    )
    return [
        Bundle.of(
            Sheet(
                "Transfer.csv",
                _map_headers_to_columns(TRANSFER_HEADERS),
                transfers,
                quantity="qty",
            )
        ),
        Bundle(
            "TRANSFER_UPLOAD",
            (Sheet("Transfer", upload_fields, transfers, quantity="qty"),),
        ),
    ]


def build_shortfall_extract(shortfalls: DataFrame) -> Bundle:
    fields = _map_headers_to_columns(("ISBN", "TOTAL_QTY_ING"))
    sheet = Sheet(
        SHORTFALL_FILE, fields, shortfalls, order=TEXT_ORDER, quantity="total_qty_ing"
    )
    return Bundle.of(sheet)


def build_locked_extract(locked: DataFrame) -> Bundle:
    fields = dict(zip(STOCK_HEADERS, LOCKED_FIELDS))
    return Bundle.of(
        Sheet("LOCKEDT.TXT", fields, locked, quantity="qty", has_header=False)
    )


def build_in_process_extract(in_process: DataFrame) -> Bundle:
    fields = dict(zip(STOCK_HEADERS, STOCK.fields))
    return Bundle.of(Sheet("INPRO.TXT", fields, in_process, quantity="qty"))


def build_numbered_feed(numbered_lines: DataFrame) -> Bundle:
    """Build an extract of all order lines with ``line_num`` and ``order_id`` appended."""
    fields = _map_headers_to_columns((*ORDERS.fields, "line_num", "order_id"))
    return Bundle.of(
        Sheet(NUMBERED_FEED, fields, numbered_lines, separator="\t", has_header=False)
    )


def _map_headers_to_columns(headers: tuple[str, ...]) -> dict[str, str]:
    return {header: header.lower() for header in headers}
