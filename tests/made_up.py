"""Builders for synthetic source rows. All names, addresses and malformed payloads are fictional."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random


def at(text):
    """Parse an ISO 8601 timestamp, passing None through."""
    return None if text is None else datetime.fromisoformat(text)


def user(seq, user_id, login="login", name="Name", updated="2022-01-02"):
    return _make_version_fields(seq, user_id, updated) | {"name": name, "login": login}


def restaurant(seq, restaurant_id, name="Diner", products=(), updated="2022-01-02"):
    menu = [
        {"_id": product, "name": product, "price": Decimal(100)} for product in products
    ]
    return _make_version_fields(seq, restaurant_id, updated) | {
        "name": name,
        "menu": menu,
    }


def order(
    seq,
    key,
    order_date,
    status="CLOSED",
    restaurant_id="r1",
    user_id="u1",
    updated=None,
):
    return _make_version_fields(
        seq, key, updated or f"2022-11-01 00:00:{seq % 60:02d}"
    ) | {
        "order_date": at(order_date),
        "final_status": status,
        "restaurant": {"id": restaurant_id},
        "order_user": {"id": user_id},
    }


def event(event_id, event_type, value, happened="2022-10-01"):
    text = value if isinstance(value, str) else json.dumps(value)
    return {
        "id": event_id,
        "event_ts": at(happened),
        "event_type": event_type,
        "event_value": text,
    }


def line(product_id, cost, bonus_payment=0, bonus_grant=0):
    return {
        "product_id": product_id,
        "product_name": "Soup",
        "price": cost,
        "quantity": 1,
        "product_cost": cost,
        "bonus_payment": bonus_payment,
        "bonus_grant": bonus_grant,
    }


def make_payment(event_id, order_key, *lines, happened="2022-10-01"):
    header = {"user_id": 1, "order_id": order_key, "order_date": "2022-10-01 10:00:00"}
    return event(
        event_id, "bonus_transaction", header | {"product_payments": lines}, happened
    )


def courier(seq, courier_id, name="Rider"):
    payload = json.dumps({"_id": courier_id, "name": name})
    return {"load_seq": seq, "fetched_at": at("2022-01-02"), "payload": payload}


def delivery(
    seq, key, delivery_ts, courier_id="c1", rate="5", order_sum="1000", tip="0"
):
    return {
        "load_seq": seq,
        "fetched_at": at("2022-11-01"),
        "delivery_id": key,
        "order_id": f"order of {key}",
        "courier_id": courier_id,
        "address": "1 Mill Lane",
        "delivery_ts": delivery_ts,
        "rate": rate,
        "order_sum": order_sum,
        "tip_sum": tip,
    }


def _make_version_fields(seq, object_id, updated):
    return {
        "load_seq": seq,
        "fetched_at": at(updated),
        "_id": object_id,
        "update_ts": at(updated),
    }


class _EdgeCaseRowGenerator(Random):
    """Generate rows from few keys and timestamps, so ties, duplicates and boundaries are common."""

    DAYS = [
        at(text)
        for text in (
            "2022-01-01",
            "2022-02-14 23:00",
            "2022-03-13 02:00",
            "2022-06-30 23:00",
            "2022-12-15 14:00",
            "2023-01-31 23:59:59",
            "2023-02-10 12:00",
            "2023-03-02",
        )
    ]
    NAMES = ["Ada", "ada", "Ada ", "", "Zoë", 'The "Pot"', "🍜" * 255]

    def mostly(self, typical, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else typical

    def key(self, prefix, cardinality):
        return self.mostly(
            f"{prefix}{self.randrange(cardinality)}", f"{prefix.upper()}1", ""
        )

    def name(self):
        return self.mostly(self.choice(self.NAMES), None, "x" * 256)

    def time(self):
        seconds = self.choice(
            [0, 0, 0.000001, 0.75, 1, 1800, 5400, 5401, 7200, 14401, 8 * 86400]
        )
        return self.choice(self.DAYS) + timedelta(seconds=seconds)

    def arrivals(self, count, make_row, seq_col="load_seq", time_col="fetched_at"):
        times = sorted(self.time() for _ in range(count))
        for late_index in self.sample(range(count), count // 10):
            times[late_index] = min(times[late_index], self.time())
        rows = [
            {seq_col: 3 * i - 5, time_col: ts} | make_row()
            for i, ts in enumerate(times)
        ]
        rows += self.choices(rows, k=count // 8)
        return self.sample(rows, len(rows))

    def user(self):
        login = self.mostly(self.key("login", 40), None)
        return {
            "_id": self.key("u", 16),
            "name": self.name(),
            "login": login,
            **self.updated(),
        }

    def updated(self):
        return {"update_ts": self.mostly(self.time(), at("1969-12-31 23:59:59.5"))}

    def entry(self):
        price = self.mostly(
            self.choice(["10", "12.5"]), "-1", "0", "999000000.99", "999000001"
        )
        product_id = self.mostly(self.key("p", 8), None)
        return {
            "_id": product_id,
            "name": self.name(),
            "price": self.mostly(Decimal(price), None),
        }

    def restaurant(self):
        entries = [self.mostly(self.entry(), None) for _ in range(self.randrange(7))]
        menu = self.mostly(entries, None)
        restaurant_id = self.key("r", 6)
        name = None if restaurant_id == "r5" else self.name()
        return {"_id": restaurant_id, "name": name, "menu": menu, **self.updated()}

    def link(self, prefix, cardinality):
        return self.mostly({"id": self.key(prefix, cardinality)}, None, {"id": None})

    def order(self):
        status = self.choice(["CLOSED", "CLOSED", "CLOSED", "CANCELLED", "OPEN"])
        return {
            "_id": self.key("o", 50),
            "order_date": self.mostly(
                self.time(), None, at("1970-01-01"), at("2500-01-01")
            ),
            "final_status": self.mostly(status, None, "closed", "CLOSED "),
            "restaurant": self.link("r", 6),
            "order_user": self.link("u", 17),
            **self.updated(),
        }

    def amount(self, *typical_values):
        if self.random() < 0.75:
            return self.choice(typical_values)
        edge_cases = (
            None,
            "n/a",
            "1e2",
            -3,
            "-0.004",
            "999999999999.99",
            "999999999999.995",
        )
        return self.mostly(self.choice(["12.505", 0.125, "7"]), *edge_cases)

    def line(self):
        return {
            "product_id": self.key("p", 8),
            "product_name": "Soup",
            "price": self.amount(10, 12.5),
            "quantity": self.mostly(self.randrange(4), "2", 1.5),
            "product_cost": self.amount(100, 250.1),
            "bonus_payment": self.amount(0, 0, 30, 120),
            "bonus_grant": self.amount(3, 5),
        }

    def event(self):
        kind = self.choice(
            ["bonus_transaction", "bonus_transaction", "user_rank", "user_balance"]
        )
        value = {"user_id": self.mostly(self.randrange(6), None, "4", "x", 2**70)}
        if kind == "user_rank":
            value |= {"rank_id": self.randrange(4), "rank_name": self.name()}
            value |= {"rank_award": self.amount(0, 5)}
        elif kind == "user_balance":
            value |= {
                "balance": self.amount(0, 5, 10, -5),
                "tags": [{"a": None}, [], 1, {"b": {}}],
            }
        else:
            order_ts = self.mostly(
                f"{self.time():%Y-%m-%d %H:%M:%S}", "2022-02-30 10:00:00", None
            )
            lines = [self.line() for _ in range(self.randrange(5))]
            value |= {"product_payments": self.mostly(lines, None, {}, [None], [1])}
            value |= {"order_id": self.key("o", 52), "order_date": order_ts}
        return {
            "event_type": self.mostly(kind, kind.upper(), ""),
            "event_value": self.text(value),
        }

    def text(self, value):
        text = json.dumps(
            value, sort_keys=self.random() < 0.5, ensure_ascii=self.random() < 0.5
        )
        return self.mostly(
            text, text[:-1], f"{text} x", f"[{text}]", "", "null", "timed out"
        )

    def courier(self):
        value = {"name": self.name(), "_id": self.mostly(self.key("c", 5), None)}
        return {"payload": self.text(value)}

    def time_text(self):
        ts = self.time().isoformat(self.choice(" T"))
        edge_cases = (
            "2022-02-30 10:00:00",
            "1970-01-01 00:00:00",
            "2022-10-01",
            f"{ts}\n",
            f" {ts}",
        )
        return self.mostly(ts, None, *edge_cases)

    def delivery(self):
        order_sum = self.choice(["1000", "2000", "2001", "350", "3000", None])
        return {
            "delivery_id": self.mostly(self.key("d", 200), None),
            "order_id": self.mostly(self.key("o", 52), None),
            "order_ts": self.time_text(),
            "courier_id": self.mostly(self.key("c", 6), None),
            "address": self.mostly('2 "Mill"\nLane', None, ""),
            "delivery_ts": self.time_text(),
            "rate": self.mostly(self.choice("0345"), None, "4.5", "-9", "+4", "٣"),
            "order_sum": self.mostly(
                order_sum, "12.50", "-500", "100000000", "3000000000"
            ),
            "tip_sum": self.mostly(
                self.choice(["0", "10.005", None]), "-400", "1,5", "100000000"
            ),
        }


def generate_edge_case_rows(seed=1):
    """Generate rows for every source with many nulls, duplicates, ties, late and malformed data."""
    gen = _EdgeCaseRowGenerator(seed)
    ranks = [
        (-1, "1", "0"),
        (1, "3", "0"),
        (2, "5", "500"),
        (4, "-1", "500"),
        (5, "7.5", "2000"),
    ]
    return {
        "user_docs": gen.arrivals(40, gen.user),
        "restaurant_docs": gen.arrivals(60, gen.restaurant),
        "order_docs": gen.arrivals(200, gen.order),
        "bonus_outbox": gen.arrivals(400, gen.event, "id", "event_ts"),
        "courier_records": gen.arrivals(90, gen.courier),
        "delivery_records": gen.arrivals(260, gen.delivery),
        "bonus_ranks": [
            (i, f"Rank {i}", Decimal(pct), Decimal(threshold))
            for i, pct, threshold in ranks
        ],
        "bonus_users": [(account_id, gen.key("u", 4)) for account_id in range(-2, 8)],
        "workflow_cursors": [
            ("bonus_outbox", '{"last_loaded_id": "301", "note": [1]}'),
            ("bonus_users", '{"last_loaded_id": 2.5}'),
            ("bonus_ranks", '{"last_loaded_id": 99}'),
            ("order_docs", '{"last_loaded_ts": "2022-03-13T02:00:00.000001"}'),
            ("user_docs", '{"last_loaded_ts": '),
            ("Delivery_records", '{"last_loaded_ts": "2023-01-01 00:00:00"}'),
        ],
    }
