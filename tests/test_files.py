"""Ledger and quote files with headers in different places and orders."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from flowlens.plans.ingest import ledger_files_ingest, market_files_ingest
from flowlens.sources.files import LEDGER_ENDING, QUOTES_ENDING, read_ledger_files, read_quote_files, stock_file

# Made-up ledgers and quotes.
STRAIGHT = """owner_id,sector,gender,age,trading_date,registration_date,transaction_type,price,volume
9007199254740993,Households,male,35-44,2005-01-07,2005-01-07,10,1.234567,3
,"Banks, ""big""
and small",no-gender,no-age,2005-01-07 00:00:00,,20,,9007199254740993
"""
TURNED = """volume,extra,price,transaction_type,age,gender,sector,trading_date,owner_id
5,x,2,20,no-age,no-gender,Households,2005-01-10,7
6,"a,b",2,30,,,"",2005-01-10,7
7,,2.5,10,,,Households,2005-01-10,8
"""


def write(folder, stock: str, ending: str, text: str) -> None:
    (folder / stock_file(stock, ending)).write_text(text, encoding="utf-8", newline="")


def test_ledgers_by_their_own_headers(spark, tmp_path):
    stocks = ["Öljy & Kaasu", "_a/b+c%20 D"]
    write(tmp_path, stocks[0], LEDGER_ENDING, STRAIGHT)
    write(tmp_path, stocks[1], LEDGER_ENDING, "﻿" + TURNED)
    (tmp_path / "notes.csv").write_text("not,a,ledger\n")
    clean = {(r.stock, r.volume): r for r in ledger_files_ingest(spark, str(tmp_path)).collect()}
    assert set(clean) == {(stocks[0], 3), (stocks[0], 9007199254740993), (stocks[1], 7)}
    first, second = clean[stocks[0], 3], clean[stocks[0], 9007199254740993]
    assert (first.owner_id, first.price, first.date) == (9007199254740993, Decimal("1.234567"), datetime.date(2005, 1, 7))
    assert (second.owner_id, second.price, second.category) == (None, None, 'Banks, "big"\nand small')
    assert read_ledger_files(spark, str(tmp_path)).count() == 5


def test_a_ledger_without_a_needed_column_stops_the_job(spark, tmp_path):
    write(tmp_path, "whole", LEDGER_ENDING, TURNED)
    write(tmp_path, "partial", LEDGER_ENDING, TURNED.replace("price", "prize"))
    with pytest.raises(ValueError, match="partial_categorized.csv has no column price"):
        read_ledger_files(spark, str(tmp_path))


def test_both_quote_layouts(spark, tmp_path):
    headers = ["Date", "Closing price", "Opening price", "High price", "Low price", "Average price", "Total volume", "Turnover", "Trades"]
    values = ["7.1.2005", "9,95", "9,5", "10", "9", "9,75", "1200", "11700,5", "31"]
    write(tmp_path, "narrow", QUOTES_ENDING, f"{';'.join(headers)}\n{';'.join(values)}\n")
    wide = [["Quotes of the day"], ["Bid", *reversed(headers), "Ask", "Currency"], ["", *reversed(values), "", "EUR"]]
    write(tmp_path, "wide", QUOTES_ENDING, "\n".join(";".join(line) for line in wide))
    write(tmp_path, "silent", QUOTES_ENDING, ";".join(headers) + "\n")
    (tmp_path / "index_stock.csv").write_text("Date;Close\n07.01.2005;250.5\n10.01.2005;\n")
    rows = sorted(market_files_ingest(spark, str(tmp_path)).collect())
    day = (datetime.date(2005, 1, 7), 9.5, 10.0, 9.0, 9.95, 1200, 9.75, 11700.5, 31.0, 250.5)
    assert [tuple(r) for r in rows] == [("narrow", *day), ("wide", *day)]
    assert read_quote_files(spark, str(tmp_path)).count() == 2


def test_no_files_give_no_rows(spark, tmp_path):
    assert read_quote_files(spark, str(tmp_path)).count() == 0
