from datetime import date

import pytest

from stockweave.functions.codes import (
    company_key,
    extract_epc_serial,
    extract_label_code,
    piece_count,
)
from stockweave.functions.times import HOUR, floor_time, parse_load_time, to_utc_date
from tests.comparing import collect_sorted_rows
from tests.tables import utc

TEXT_CASES = {
    extract_epc_serial: {
        "1||AB": "AB",
        "1||2||C": "2||C",
        "1|||C": "|C",
        "1||": "",
        "AB": None,
    },
    extract_label_code: {
        "12 - Sale - X": "12",
        "12-Sale": "12-Sale",
        " - X": "",
        "4  - Y": "4 ",
    },
    piece_count: {
        **{" 15 ": 15, "007": 7, "999999999": 999_999_999},
        **dict.fromkeys(
            ["", "n/d", "12,5", "-3", "+4", "1234567890", "5\n", "\t6", "٣"]
        ),
    },
    parse_load_time: {
        "29/02/2024 23:59": utc(2024, 2, 29, 23, 59),
        **dict.fromkeys(
            ["29/02/2023 10:00", "01/01/2024 24:00", "1/1/2024 10:00", "2024-01-01"]
        ),
    },
}


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_sorted_rows(df.withColumn("result", function("value"))))


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_functions(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    assert evaluate(spark, function, expected) == expected


def test_company_key_is_null_for_null_code(spark):
    keys = evaluate(spark, lambda code: company_key(1, code), ["7", None])
    assert keys == {"7": "1||7", None: None}


def test_date_and_hour_truncation_use_utc(spark):
    month_end = utc(2024, 1, 31, 23, 59, 59, 999_999)
    pre_epoch = utc(1969, 12, 31, 23, 59, 59, 500_000)
    assert evaluate(spark, to_utc_date, [month_end, pre_epoch], "timestamp") == {
        month_end: date(2024, 1, 31),
        pre_epoch: date(1969, 12, 31),
    }
    assert evaluate(
        spark, lambda time: floor_time(time, HOUR), [month_end, pre_epoch], "timestamp"
    ) == {
        month_end: utc(2024, 1, 31, 23),
        pre_epoch: utc(1969, 12, 31, 23),
    }
