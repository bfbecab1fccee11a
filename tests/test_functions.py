import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from daybook.frames import create_local_dataframe
from daybook.functions.dates import parse_posting_date
from daybook.functions.encoding import decode_cp1252, decode_utf8
from daybook.functions.items import has_valid_check_digit
from daybook.functions.text import join_fields, scrub, split_fields, upload_format_sql
from daybook.rules import Rules


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_cases(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_posting_date(spark):
    valid_dates = [
        "3/9/2025",
        "03/09/2025",
        "2025-03-09",
        "20250309",
        "3/9/25",
        "3/9/2025 7:05:00",
    ]
    invalid_dates = [
        None,
        "",
        "soon",
        " 3/9/2025",
        "3/9/2025x",
        "3/9/2025\n",
        "2/30/2025",
        "2/29/25",
        "13/1/25",
        "2025-3-9",
        "3/9/025",
        "003/9/2025",
        "00000101",
        "2025039",
        "٣/٩/٢٠٢٥",
    ]
    cases = dict.fromkeys(valid_dates, date(2025, 3, 9)) | dict.fromkeys(invalid_dates)
    cases |= {"12/31/99": date(2099, 12, 31), "2/29/24": date(2024, 2, 29)}
    assert_cases(spark, parse_posting_date("value"), cases)


def test_formats_amounts_with_at_least_one_decimal_and_no_exponent(spark):
    texts = [
        "0.0",
        "0.5",
        "0.0001",
        "-12.25",
        "100.0",
        "10000000.0",
        "999999999999999.9999",
    ]
    cases = {Decimal(text): text for text in texts} | {None: None}
    assert_cases(
        spark, expr(upload_format_sql("value", "decimal(19,4)")), cases, "decimal(19,4)"
    )


def test_decoding_matches_python_on_invalid_bytes(spark):
    # Random byte sequences covering UTF-8 boundary values and bytes undefined in cp1252.
    alphabet = b"A,\x80\x81\x8f\x90\x9d\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    rng = random.Random(1)
    lines = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)]
    for decode, codec in ((decode_utf8, "utf-8"), (decode_cp1252, "cp1252")):
        decoded = evaluate(spark, decode(col("value")), lines, "binary")
        assert decoded == [line.decode(codec, "replace") for line in lines]


def test_split_fields(spark):
    long_text = 'x"",' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say ""hi""", b ': ['say "hi"', " b "],
        '12" deep,a ""b"",6"': ['12" deep', 'a ""b""', '6"'],
        f'"{long_text}",z': [long_text.replace('""', '"'), "z"],
    }
    assert_cases(spark, split_fields(col("value"), ","), cases)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_join_and_split_fields_round_trip(spark, separator):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,\t"\\#é', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(500)
    ]
    line_expr = join_fields(["value[0]", "value[1]", "value[2]"], separator)
    lines = evaluate(spark, line_expr, records, "array<string>")
    assert list(csv.reader(lines, delimiter=separator)) == records
    assert evaluate(spark, split_fields(col("value"), separator), lines) == records


def test_scrub_preserves_curly_quotes_and_tabs(spark):
    assert_cases(spark, scrub("value"), {'"a", b\'s\t“c’': "a bs\t“c’", "',": ""})


def test_check_digit(spark):
    invalid_codes = ["9780000000003", "978000000002", "978-000000002", "", None]
    cases = {"9780000000002": True} | dict.fromkeys(invalid_codes, False)
    assert_cases(spark, has_valid_check_digit(col("value")), cases)


def test_rules_from_settings():
    rules = Rules.from_settings({"excluded_accounts": ["1"], "run_date": "2025-04-01"})
    assert rules == Rules(excluded_accounts=("1",), run_date=date(2025, 4, 1))
    with pytest.raises(TypeError):
        Rules.from_settings({"excluded_acounts": []})
