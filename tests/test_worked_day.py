"""End-to-end tests that check one synthetic day's output text against hand-computed results."""

from datetime import date

import pytest

from daybook.operators.movements import stage_movements
from daybook.operators.order_lines import classify_lines
from daybook.plans.nightly import run_nightly
from daybook.plans.rerun import rerun_folder
from daybook.rules import Rules
from daybook.schemas import MOVEMENTS, ORDERS, STOCK
from daybook.sources.feeds import MalformedFeedError
from daybook.sources.landing import FolderLanding
from daybook.sources.lookups import Lookups
from tests.helpers import (
    FIRST_DAY,
    to_multiset,
    write_landing_file,
    create_feed_df,
    read_published_sheets,
    collect_rows,
    table,
)

ORDER_LINES = [
    {"ordnum": "Z", "billto": "C1", "qty": 5, "ext": 30, "ponumber": "N/A"},
    {"ordnum": "A", "qty": 0, "ext": 0},
    {"ordnum": "A", "qty": 4, "ext": 24},
    {"ordnum": "Z", "billto": "C1", "isbn": "102", "qty": 2, "ext": 12, "ingwhs": "HH"},
    {"ordnum": "B", "billto": "000799074"},
    {
        "ordnum": "C",
        "billto": "000808073",
        "isbn": "102",
        "qty": -1,
        "ext": -6,
        "price": -10,
    },
    {
        "ordnum": "D",
        "ext": 0,
        "price": 0,
        "discount": 0,
        "rettyp": "20",
        "ingwhs": "HH",
    },
    {"ordnum": "D", "isbn": "102", "qty": 3, "ext": 18},
    {"ordnum": "E", "otypesra": "S1", "ext": 6.126, "billtoname": "Shop, No. 2"},
    {
        "ordnum": "F",
        "otype": None,
        "billto": "C3",
        "isbn": None,
        "qty": 7,
        "discount": None,
    },
    {"ordnum": "G", "isbn": "9781462900001"},
    {"ordnum": "H", "qty": 9, "ext": 0},
]
MOVEMENT_LINES = [
    {"qty": -4, "linenum": "01"},
    {"whs": "1111111", "qty": -2, "acttype": "DT"},
    {"ean": 102, "qty": -3, "acttype": "??"},
    {"whs": "1111111", "ean": 102, "acttype": "TH"},
    {"qty": 9, "acttype": "SS"},
    {"whs": "6317601", "ean": "0101", "qty": -5, "acttype": "CC"},
    {"whs": "6318681", "ean": 102, "qty": 8, "acttype": "RR"},
    {"whs": "1111111", "qty": -6, "acttype": "KA", "fromloc": "IX"},
]
STOCK_LINES = [
    {"qty": 3},
    {"invcode": "OP", "qty": 4, "column12": '"on hold, 6"" tear"'},
    {"san": "6317601"},
    {"invcode": "ZZ"},
]

ORDER_HEADER = "ORDUNIQ,ORDNUMBER,CUSTOMER,PONUMBER,ORDDATE,DESC,COMMENT,POSTINV"
DETAIL_HEADER = "ORDUNIQ,LINENUM,ITEM,LOCATION,QTYORDERED,PRIUNTPRC,DISCPER,QTYSHIPPED"
FIRST_SALE = "6300,ZI,ACCT1,N/A,3/11/2025,ZI,TRANSFILE_031125,FALSE"
CREDIT_DETAIL = [
    "CRDUNIQ,LINENUM,ITEM,LOCATION,QTYRETURN,PRIUNTPRC,DISCPER",
    "6303,1,102,DAMAGE,-1,10.0,40.0",
]
TRANSFERS = [
    "01,101,IPS,ING,4,IPS_TRANS_031225,4",
    ",101,ING,DAMAGE,2,IPS_TRANS_031225,2",
    ",102,ING,ING,1,IPS_TRANS_031225,1",
    ",101,IX,,6,IPS_TRANS_031225,6",
]
SHARED_OUTPUTS = {
    "Credit_Debit_Notes": [
        "CRDUNIQ,ORDNUMBER,CUSTOMER,PONUMBER,ORDDATE",
        "6303,CI,ACCT2,,3/11/2025",
    ],
    "RV_Header": [
        ORDER_HEADER,
        "6304,DI,C2,,3/11/2025,DI,TRANSFILEREV_031125,FALSE",
        "6308,HI,C2,,3/11/2025,HI,TRANSFILEREV_031125,FALSE",
    ],
    "RV_Detail": [
        "ORDUNIQ,LINENUM,ITEM,REVIEW,LOCATION,QTYORDERED,PRIUNTPRC,DISCPER,QTYSHIPPED",
        "6304,1,101,REVIEW,DAMAGE,1,0.0,100.0,1",
        "6308,1,101,REVIEW,ING,9,10.0,100.0,9",
    ],
    "Transfer.csv": ["linenum,Ean,Fromloc,Toloc,Qty,Ponum,Qtyreq", *TRANSFERS],
    "Transfer": ["LINENUM,EAN,FROMLOC,TOLOC,QTY,PONUM,QTYREQ", *TRANSFERS],
    "ING_Transfers.csv": ["ISBN,TOTAL_QTY_ING", "101,-3"],
    "LOCKEDT.TXT": [",20250312,631760X,,,101,QH,3"],
    "INPRO.TXT": [
        "F1,Fdate,San,ISBN10,F5,ISBN,Invcode,QTY,column9,column10,column11,column12,column13",
        ',20250312,631760X,,,101,OP,4,,,,"on hold, 6"" tear",',
    ],
}


@pytest.fixture
def folder(tmp_path):
    for feed, records in (
        (ORDERS, ORDER_LINES),
        (MOVEMENTS, MOVEMENT_LINES),
        (STOCK, STOCK_LINES),
    ):
        write_landing_file(tmp_path / "delivered", feed, FIRST_DAY, records)
    return tmp_path / "delivered"


@pytest.fixture
def lookups(spark):
    crossref = [("C1", "ACCT1"), ("SHIP", "ACCT2"), ("C3", None)]
    return Lookups(
        account_crossref=table(spark, "account_crossref", crossref),
        item_master=table(spark, "item_master", [("101", "Alpha")]),
        on_hand=table(spark, "on_hand", [("101", 6), ("102", 3)]),
    )


def read_lines_by_sheet(out):
    return {
        sheet: text.splitlines()
        for sheet, text in read_published_sheets(out, FIRST_DAY).items()
    }


def test_rerun_publishes_expected_outputs(folder, lookups, out):
    rerun_folder(folder, FIRST_DAY, lookups, out)
    assert read_lines_by_sheet(out) == SHARED_OUTPUTS | {
        "Orders": [
            ORDER_HEADER,
            FIRST_SALE,
            "6306,FI,,,3/11/2025,FI,TRANSFILE_031125,FALSE",
        ],
        "Order_Details": [
            DETAIL_HEADER,
            "6300,1,101,ING,5,10.0,40.0,5",
            "6301,2,101,ING,4,10.0,40.0,4",
            "6300,2,102,IPS,2,10.0,40.0,2",
            "6304,2,102,ING,3,10.0,40.0,3",
            "6306,1,,ING,7,10.0,,7",
        ],
        "Credit_Debit_Detail": CREDIT_DETAIL,
    }


def test_nightly_run_publishes_expected_outputs(spark, folder, lookups, out):
    run_nightly(FolderLanding.from_folder(spark, folder), lookups, out)
    sheets = read_lines_by_sheet(out)
    titled_item = "101".ljust(24) + ",Alpha"
    untitled_item = "102".ljust(24) + ","
    expected = SHARED_OUTPUTS | {
        "Orders": [ORDER_HEADER, FIRST_SALE],
        "Order_Details": [
            DETAIL_HEADER,
            "6300,1,101,ING,5,10.0,40.0,5",
            "6300,2,102,IPS,2,10.0,40.0,2",
            "6301,2,101,ING,4,10.0,40.0,4",
            "6304,2,102,ING,3,10.0,40.0,3",
        ],
        "Credit_Debit_Details": CREDIT_DETAIL,
        "Credit_Debit_Detail_Serial_Nos": [
            "CRDUNIQ,LINENUM,SERIALNUMF,DETAILNUM,COST,QTY"
        ],
        "INV_ADJ_CC_IPS": ["REASONCODE,WHS,EAN,TITLE,QTY", f"CC,IPS,{titled_item},-5"],
        "INV_ADJ_OH_ING": ["REASONCODE,WHS,EAN,TITLE,QTY", f"KA,ING,{titled_item},6"],
        "INV_RR": ["REASONCODE,WHS,ISBN,TITLE,QTY", f"RR,DAMAGE,{untitled_item},8"],
        "INV_TI": None,
        "ADJ_S_R": [
            "ISBN,TITLE,Ordnum,Otype,Ponumber,Otypesra,Billto,Billtoname,QTY,Price,Ext,Discount",
            f'{titled_item},E,Sale,,S1,C2,"Shop, No. 2",1,10.0,6.13,40.0',
        ],
    }
    assert {name: sheets.get(name) for name in expected} == expected
    numbering = [" ".join(line.split("\t")[22:]) for line in sheets["IPS_DAILY.TXT"]]
    assert numbering[:5] == ["1 6300", "1 6301", "2 6301", "2 6300", "1 6302"]
    assert len(numbering) == len(ORDER_LINES)


def test_rerun_without_lookups_skips_account_mapping_and_shortfall_report(folder, out):
    rerun_folder(folder, FIRST_DAY, Lookups(), out)
    sheets = read_lines_by_sheet(out)
    assert sheets["Orders"][1] == FIRST_SALE.replace("ACCT1", "C1")
    assert "ING_Transfers.csv" not in sheets


def test_rerun_raises_on_malformed_or_missing_file(folder, out, tmp_path):
    write_landing_file(folder, MOVEMENTS, FIRST_DAY, [{}, {"qty": "many"}])
    with pytest.raises(MalformedFeedError, match="bad_qty"):
        rerun_folder(folder, FIRST_DAY, Lookups(), out)
    write_landing_file(tmp_path / "partial", ORDERS, FIRST_DAY, [{}])
    with pytest.raises(FileNotFoundError, match=".CDT or .CDP"):
        rerun_folder(tmp_path / "partial", FIRST_DAY, Lookups(), out)
    assert out.contents().number == 0


def test_return_codes_map_to_doc_type_and_warehouse(spark):
    damage_codes = "20 50 2001 2002 2008 2009 2020 2501 2509 3501 3509 3520".split()
    expected = [(code, "CR", "DAMAGE") for code in damage_codes]
    expected += [("2018", "CR", "ING"), ("3508", "CR", "ING"), ("020", "SL", "ING")]
    orders_df = create_feed_df(
        spark, ORDERS, [{"rettyp": code} for code, _, _ in expected]
    )
    assert collect_rows(
        classify_lines(orders_df), "rettyp", "doc_type", "whs"
    ) == to_multiset(expected)


def test_custom_rules_override_defaults(spark):
    rules = Rules(
        excluded_accounts=(),
        excluded_isbn_prefixes=("10",),
        ips_site_prefix="1",
        run_date=date(2025, 6, 1),
    )
    orders_df = create_feed_df(
        spark, ORDERS, [{"billto": "000799074", "isbn": "7"}, {"isbn": "101"}]
    )
    assert collect_rows(classify_lines(orders_df, rules), "isbn") == to_multiset(
        [("7",)]
    )
    movements_df = stage_movements(
        create_feed_df(spark, MOVEMENTS, [{"whs": "1111111"}]), rules
    )
    assert collect_rows(movements_df, "fromloc", "ponum") == to_multiset(
        [("IPS", "IPS_TRANS_060125")]
    )
