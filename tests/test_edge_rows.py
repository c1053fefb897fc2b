"""Rows made up for the tests: an empty ledger, odd price files, means and candles on a boundary."""

from decimal import Decimal

from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, HOUR
from chaintally.operators.activity import transaction_metrics
from chaintally.operators.hours import closed_labels, resume_labels
from chaintally.operators.legs import resolve_addresses
from chaintally.sources.prices import load_daily_prices, parse_price_pages

FIRST = DEFAULT.first_label


def ledger(spark, rows):
    columns = ("index", "timestamp", "txid", "type", "asset_id", "sender_address_index", "receiver_address_index",
               "close_address_index", "amount", "close_amount", "sender_balance", "receiver_balance", "close_balance")
    kinds = "index long, timestamp long, txid string, type string, asset_id long, sender_address_index long, receiver_address_index long, " \
            "close_address_index long, amount decimal(24,0), close_amount decimal(24,0), sender_balance decimal(24,0), " \
            "receiver_balance decimal(24,0), close_balance decimal(24,0)"
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], kinds)


def test_an_empty_ledger_closes_no_hour(spark):
    empty = ledger(spark, [])
    assert closed_labels(empty).count() == 0
    assert resume_labels(empty, spark.createDataFrame([], "timestamp long")).count() == 0
    one = ledger(spark, [{"index": 1, "timestamp": FIRST + HOUR}])
    assert [r.timestamp for r in closed_labels(one).orderBy("timestamp").collect()] == [FIRST, FIRST + HOUR]


def test_daily_prices_lose_all_white_space_and_are_compared_before_rounding(spark):
    raw = spark.createDataFrame([("\t6/16/2019\n", "1.5\t"), ("6/17/2019", "0.1234561"), ("6/17/2019", " 0.1234562"),
                                 ("6/18/2019", "2.0"), ("6/18/2019", "2")], "timestamp string, price string")
    found = {str(r.date): r.price for r in load_daily_prices(raw).rows.collect()}
    assert found == {"2019-06-16": Decimal("1.500000"), "2019-06-17": None, "2019-06-18": Decimal("2.000000")}


def test_the_mean_payment_is_rounded_once(spark):
    # 2500 payments of 4999.9996 base units on average: just below half a hundredth of a coin.
    rows = ledger(spark, [{"index": i, "timestamp": FIRST - HOUR, "type": "pay", "amount": Decimal(5000 - (i == 0))} for i in range(2500)])
    labels = spark.createDataFrame([(FIRST,), (FIRST + HOUR,)], "timestamp long")
    found = {r.timestamp: r.average_algo_amount for r in transaction_metrics(rows, labels).collect()}
    assert found == {FIRST: Decimal("0.00"), FIRST + HOUR: None}


def test_candles_do_not_depend_on_page_order(spark):
    def page(close):
        return ("algo-usd", 0, 86399, 200, '{"history":[{"timestamp":0,"low":1,"high":1,"open":1,"close":%s,"volume":1}]}' % close)

    for closes in ((2, 3), (3, 2)):
        pages = spark.createDataFrame([page(c) for c in closes], "pair string, since long, until long, status int, body string")
        pages = pages.withColumn("fetched_at", F.lit("2019-09-01").cast("timestamp")).select(*schemas.INPUTS["price_pages"].names)
        assert [r.close for r in parse_price_pages(pages).rows.coalesce(1).collect()] == [Decimal(3)]


def test_parties_without_an_account_stay_null(spark):
    accounts = spark.createDataFrame([(1, "A"), (2, "B")], "index long, address string")
    rows = ledger(spark, [{"index": 5, "sender_address_index": 1, "receiver_address_index": 2}, {"index": 6, "sender_address_index": 2, "close_address_index": 1},
                          {"index": 7, "sender_address_index": 9, "receiver_address_index": 1}])
    found = {(r["index"], r.sender, r.receiver, r.close) for r in resolve_addresses(rows, accounts).collect()}
    assert found == {(5, "A", "B", None), (6, "B", None, "A")}
