"""Sales matched with purchases against a plain queue, and running totals against plain windows."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from pricelake.operators.trades import realized_gains

START = dt.datetime(2024, 1, 1)
TRADES = "user_id long, event_id long, ts timestamp_ntz, coin_id string, units long, buys boolean, price string"
QUOTES = "coin_id string, source_name string, source_timestamp timestamp_ntz, price decimal(20,10)"


def plain_gains(trades, quotes):
    prices = defaultdict(dict)
    for coin, source, ts, price in sorted(quotes, key=lambda q: q[1], reverse=True):
        if price > 0:
            prices[coin][ts] = price
    held, found = defaultdict(deque), {}
    for user, event, ts, coin, units, buys, _ in sorted(trades, key=lambda t: (t[2], t[1])):
        price = next((prices[coin][at] for at in sorted(prices[coin], reverse=True) if at <= ts), None)
        line = held[user, coin]
        if buys:
            line.extend([price] * units)
            continue
        paid = [line.popleft() for _ in range(min(units, len(line)))]
        proceeds = Decimal(0) if not paid else None if price is None else price * len(paid)
        cost = None if None in paid else sum(paid, Decimal(0))
        gain = None if proceeds is None or cost is None else proceeds - cost
        found[user, event, ts] = (coin, units, units - len(paid), proceeds, cost, gain)
    return found


def test_gains_equal_a_plain_queue(spark):
    rng = random.Random(5)
    moments = [START + dt.timedelta(hours=h) for h in range(60)]
    # Made-up trades: user 1 has most of them, and an extra column has the name of one used inside.
    trades = [(rng.choice([1, 1, 1, 2, -3]), event, rng.choice(moments), rng.choice("ab"), rng.randint(1, 9), rng.random() < 0.5, "x")
              for event in range(600)]
    quotes = [(coin, source, ts, Decimal(rng.randint(-(10**14), 10**15)).scaleb(-10)) for coin in "ab" for source in ("Z", "a", "é")
              for ts in rng.sample(moments[8:], 15)]
    found = realized_gains(spark.createDataFrame(trades, TRADES), spark.createDataFrame(quotes, QUOTES))
    got = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    want = plain_gains(trades, quotes)
    assert got == want
    assert any(row[4] is None for row in want.values()) and any(row[2] for row in want.values())


def test_gains_without_purchases_or_trades(spark):
    quotes = spark.createDataFrame([], QUOTES)
    sale = spark.createDataFrame([(1, 1, START, "a", 5, False, None)], TRADES)
    assert [tuple(row)[4:] for row in realized_gains(sale, quotes).collect()] == [(5, 5, 0, 0, 0)]
    assert realized_gains(sale.limit(0), quotes).count() == 0
