from datetime import datetime, timedelta

from pyspark.sql import functions as F

from mendwork.functions.logic import first_match, flag
from mendwork.functions.paths import at_sites, path_prefixes, site_code, system_code
from mendwork.functions.text import (
    concat_lenient,
    concat_strict,
    is_blank,
    is_non_blank,
    words,
)
from mendwork.functions.times import (
    add_days,
    elapsed_hours,
    format_seconds,
    time_bucket,
)
from tests.support import make_df


def evaluate(spark, schema, rows, *expressions):
    return [
        tuple(row)
        for row in make_df(spark, schema, rows).select(*expressions).collect()
    ]


def test_concat_strict_propagates_null_and_lenient_keeps_separator(spark):
    expressions = [
        concat(*"ab", separator="-") for concat in (concat_strict, concat_lenient)
    ]
    rows = [("1", "2"), ("1", None), (None, None)]
    assert evaluate(spark, "a string, b string", rows, *expressions) == [
        ("1-2", "1-2"),
        (None, "1-"),
        (None, "-"),
    ]


def test_blank_checks_trim_only_ascii_spaces(spark):
    rows = [(None,), ("",), ("  ",), ("\t",), ("\N{NO-BREAK SPACE}",)]
    assert evaluate(
        spark, "text string", rows, is_blank("text"), is_non_blank("text")
    ) == [
        (True, None),
        (True, False),
        (True, False),
        (False, True),
        (False, True),
    ]


def test_tokenization_lowercases_and_strips_precomposed_and_combining_accents(spark):
    rows = [
        ("CORROSÃO; corrosa\N{COMBINING TILDE}o\N{NO-BREAK SPACE}d'água_Ø 12🔧ДОМ",),
        (" - ",),
    ]
    assert evaluate(spark, "text string", rows, words("text")) == [
        (["corrosao", "corrosao", "d", "agua", "ø", "12", "дом"],),
        ([],),
    ]


def test_first_match_and_flag_treat_null_condition_as_false(spark):
    value = F.col("value")
    label = first_match([(value > 5, "high"), (value > 0, "low")], "none")
    assert evaluate(
        spark, "value int", [(9,), (1,), (None,)], label, flag(value > 5)
    ) == [
        ("high", 1),
        ("low", 0),
        ("none", 0),
    ]


def test_parses_path_components(spark):
    rows = [("900001.1234.77",), ("ABCDEFG",), ("ABC.",), (" 900001..1",), (None,)]
    expressions = (
        site_code("p"),
        system_code("p"),
        at_sites("p", ["900001"]),
        path_prefixes("p"),
    )
    assert evaluate(spark, "p string", rows, *expressions) == [
        ("900001", "1234", True, ["900001", "900001.1234", "900001.1234.77"]),
        ("ABCDEF", "ABCD", False, ["ABCDEFG"]),
        ("ABC.", "", False, ["ABC"]),
        (" 90000", ".1", False, [" 900001", " 900001.1"]),
        (None, None, None, None),
    ]


def test_time_functions_ignore_session_timezone_dst(spark):
    start = datetime(2024, 3, 9, 2, 30, 9, 999999)
    end = datetime(2024, 3, 10, 2, 30, 9, 999999)
    hour = timedelta(hours=1)
    assert evaluate(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(start, end)],
        add_days("start", 1),
        elapsed_hours("start", "end"),
        time_bucket("end", hour) - time_bucket("start", hour),
        format_seconds("end"),
    ) == [(end, 24.0, 24, "2024-03-10 02:30:09")]
