"""Source tables with nulls, ties and duplicates. All names, addresses and codes are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from recoup.sources.schemas import TABLES

_LONG_SERIAL = "9" * 30
_TARIFF_CODES = ("6104.10.0001", "6104.10.0002", "6204.20.0003")
_STYLES = (
    "AB-1RED",
    "AB-1 RED",
    "AB1RED",
    "ab-1red",
    "AB-2RED",
    "CD-É",
    "CD-E",
    "EF-7",
    "GH-9",
)
_COUNTRIES = (
    "Home",
    "France",
    "Japan",
    "Canada",
    "Puerto Rico",
    "Twice",
    "Nameless",
    "Unsure",
)
_STAFF_EMAILS = (
    "ann.roe@shop.example",
    "ANN.ROE@SHOP.EXAMPLE",
    "j.p.roe@x",
    "ann-eli.roe2x",
    " kit @x",
    "émil.o'hara@x@y",
    "bo_9z.",
    "@x",
    "",
    " ",
)
_CARD_TYPES = (
    "Visa",
    " mc",
    "AMEX",
    "amazon",
    "Amazon Pay",
    "AMZN ",
    "amzn\n",
    "pay-amex",
    "éam",
    "9am",
    "Discover",
    "paypal",
    "intl_alipay",
    "cnalipay",
    "AfterPay",
    "klarna x",
    "ApplePay",
    "unknown",
    "unknown\n",
    "\tVisa",
    "  ",
)
_TEXTS = (
    "knit top",
    "Knit Top ",
    'dress, 22" drop',
    "two\nlines",
    "crème brûlée",
    "",
    "—",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality tables that exercise key collisions, sort ties and boundaries."""
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLES}


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def one(self, *values: object, nulls: float = 0.06) -> object:
        return None if self.random.random() < nulls else self.random.choice(values)

    def number(self, stop: int) -> int | None:
        return self.one(*range(stop))

    def respelt(self, text: str) -> str | None:
        return self.one(*[text] * 8, text.lower(), f" {text} ", "", " ")

    def invoice(self) -> str | None:
        return self.respelt(f"INV{self.random.randrange(90)}")

    def money(self) -> str | None:
        return self.one("10.00", "10.00", "25.55", "199.99", "0", "-3.10")

    def street(self) -> str | None:
        return self.respelt(f"{self.one(0, 0, *range(110), nulls=0)} Öak St")

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def shipped_units(self) -> list[dict]:
        timestamps = (
            *(
                "1970-01-01",
                "2000-01-01",
                "2020-12-30 23:59:59",
                "2020-12-31",
                "2023-02-01 08:00",
            ),
            *(
                "2023-03-31",
                "2023-08-30",
                "2023-09-29 23:59:59",
                "2023-09-30",
                "2023-10-25",
            ),
            *(
                "2023-11-05 10:00",
                "2023-11-05 10:00",
                "2023-12-30 23:59:59",
                "2023-12-31",
            ),
        )
        rows = []
        for _ in range(1500):
            serial = self.random.randrange(700)
            serial_variants = [f"s{serial}", str(serial), f"ss{serial}s"] * 4
            rows.append(
                {
                    "invoicenum": self.invoice(),
                    "transactionid": self.number(150),
                    "shipmentid": self.one(
                        serial % 200, serial % 200, self.number(260)
                    ),
                    "sstatus": self.one(*["shipped"] * 12, "Shipped", "returned"),
                    "shippingcountry": self.one(
                        *_COUNTRIES, "France", "Japan", "Atlantis"
                    ),
                    "rdate": self.one(*timestamps),
                    "serialnumber": self.one(
                        *serial_variants, "s0", "s0", "s", "S1", _LONG_SERIAL
                    ),
                    "productcode": self.one(
                        "P0", "P1", "P2", "P3", "P0", "P1", "p1", "P4", "P9"
                    ),
                    "ssales": self.money(),
                    "ordertype": self.one("web", "app", "phone"),
                }
            )
        near_duplicates = [
            {**row, column: self.random.choice(rows)[column]}
            for column in (
                "shippingcountry",
                "productcode",
                "ssales",
                "ordertype",
                "sstatus",
            )
            for row in self.random.sample(rows, 60)
        ]
        return self.with_copies(rows + near_duplicates)

    def shipments(self) -> list[dict]:
        dates = (
            "1999-12-31",
            "2018-12-31",
            "2019-01-01",
            "2019-01-30",
            "2019-01-31",
            "2019-02-01",
        )
        timestamps = (
            "1970-01-01",
            "2000-01-01",
            "2000-01-01 00:00:01",
            "2023-12-24 10:00",
        )
        return [
            {
                "shipmentid": i,
                "transactionid": self.one(
                    7, *[self.random.randrange(160)] * 9, nulls=0.02
                ),
                "orderdate": self.one(*dates),
                "trackingnumber": self.one(
                    "T1", "T2", "T3", f"T{i}", "", " ", nulls=0.15
                ),
                "deliverydate": self.one("2023-11-11", "2024-01-02"),
                "cost": self.money(),
                "extrastatus": self.one(
                    "Fraud x", "FRAUD", "ato fraud (1)", " fraud", "", "ok"
                ),
                "returndate": self.one(*timestamps, nulls=0.4),
                "refunddate": self.one(*timestamps, nulls=0.4),
                "verifiedby": self.one(*_STAFF_EMAILS),
            }
            for i in range(250)
        ]

    def order_headers(self) -> list[dict]:
        return [
            {
                "transactionid": i,
                "invoicenum": self.invoice(),
                "ordertype": self.one("web", "app", "phone"),
                "shippingoption": self.one("Standard", "Two Day"),
                "amount": self.money(),
                "avsresult": self.one("Y", "N", "Z", ""),
                "shippingstreet": self.street(),
                "ccstreet": self.street(),
                "shippingcountry": self.one(
                    "US", "u.s.a", "United States", " us", "France"
                ),
                "cctype": self.one(*_CARD_TYPES),
                "paymenttokenservice": self.one("", "", "", " APPLEPAY", "Apple Pay"),
                "paymentgatewaytype": self.one(
                    "", "", "", "GIP", "gip", "FACEBOOK", "CITCON"
                ),
            }
            for i in range(150)
        ]

    def order_reviews(self) -> list[dict]:
        dates = (
            "2016-12-31",
            "2017-01-01",
            "2019-01-01",
            "2023-09-30",
            "2023-10-01",
            "2024-05-01",
        )
        decisions = (
            *["Shipped"] * 6,
            *("shipped", "Pending", "Cancelled Fraud", "Cancelled Auto after Held"),
            "Cancelled by Customers after Held",
        )
        rows = [
            {
                "transactionid": self.number(170),
                "invoice": self.invoice(),
                "orderdate": self.one(*dates, "2023-10-29", "2023-10-30"),
                "site": self.one("R", "F"),
                "payment": self.one("Credit"),
                "gateway": self.one("Direct", "Direct", "Hub"),
                "country": self.one("US", "US", "us", "FR"),
                "cancelcategory": self.one(*decisions),
                "amount": self.money(),
                "pfraudrange": self.number(4),
                "request_verify": self.one("Yes", "No"),
            }
            for _ in range(400)
        ]
        return self.with_copies(rows)

    def order_log(self) -> list[dict]:
        # 12-hour intervals spanning the end of daylight saving time in Los Angeles.
        timestamps = [
            datetime(2023, 11, 4, 7, 30) + timedelta(hours=12 * i) for i in range(6)
        ]
        scores = (
            0.0,
            0.05,
            0.15,
            0.2,
            0.31,
            0.5,
            1.0,
            1.5,
            -0.2,
            float("inf"),
            float("nan"),
        )
        rows = [
            {
                "log_id": i,
                "logged_at": self.one(
                    *timestamps, timestamps[2] + timedelta(microseconds=1)
                ),
                "feed": self.random.choice(
                    ["field", "action", "score_old", "score_new", "other"]
                ),
                "objectid": self.one(3, *[self.random.randrange(170)] * 9),
                "invoice": self.invoice(),
                "fieldname": self.one(
                    "shipping.city", "shipping.zipCode", "shipping.zipcode"
                ),
                "action_name": self.one(
                    "Riskified Approved", "riskified approved", "Held"
                ),
                "pfraud": self.one(*scores, self.random.random(), self.random.random()),
            }
            for i in range(700)
        ]
        return self.with_copies(rows)

    def chargebacks(self) -> list[dict]:
        dates = (
            *(
                "2016-12-31 23:59:59",
                "2017-01-01",
                "2023-10-01",
                "2023-10-02",
                "2023-10-03",
            ),
            *("2023-10-02 09:30", "2023-10-30", "2024-04-30 23:00", "2024-05-01"),
        )
        sentinel_cases = (
            "1970-01-01",
            "1970-01-01 00:00:01",
            "1971-01-01",
            "2023-11-01 12:00",
        )
        rows = [
            {
                "id": i,
                "invoice": self.one(
                    self.invoice(), self.invoice(), f"UNKNOWN{i}", nulls=0
                ),
                "status": self.one("Open", "Dropped", "Charged back", "charged back"),
                "amount": self.money(),
                "currency": self.one("USD", "EUR", "EUR", "GBP", "eur"),
                "casenum": self.one(f"C{i}"),
                "receivedate": self.one(
                    *dates, *dates, "2024-05-01 00:00:01", "2031-01-01"
                ),
                "chargebackdate": self.one(*sentinel_cases),
                "settledate": self.one(*sentinel_cases),
                "reason": self.one(*_TEXTS),
                "reasoncode": self.one(
                    "R_F01", "rxf9", *["R_C01"] * 8, "R_C02", "RF", "R\nF"
                ),
                "cbcovered": self.one("Yes", "yes", "No"),
                "site": self.one("R", "F"),
                "entryby": self.one(*_STAFF_EMAILS),
            }
            for i in range(260)
        ]
        # Use unique invoice spellings so that no other notice supersedes these fraud disputes.
        current_fraud = {"reasoncode": "R_F01", "receivedate": "2023-10-02"}
        return rows + [
            {**row, **current_fraud, "id": 1000 + i, "invoice": f"Inv{i}"}
            for i, row in enumerate(rows[:15])
        ]

    def products(self) -> list[dict]:
        return [
            {"code": "P0", "name": "Top", "isportfolio": 1},
            {"code": " p0", "name": None, "isportfolio": 0},
            {"code": "p1 ", "name": "Dress", "isportfolio": 1},
            {"code": "P1", "name": "Dress", "isportfolio": None},
            {"code": "P2", "name": "Coat", "isportfolio": 1},
            {"code": "P2", "name": "Écharpe", "isportfolio": 0},
            {"code": "P3", "name": None, "isportfolio": 1},
            {"code": "P4", "name": "Belt", "isportfolio": 1},
        ]

    def inventory_items(self) -> list[dict]:
        dates = (
            "2014-04-30 23:59",
            "2014-05-01",
            "2022-11-04 23:59",
            "2022-11-05",
            "2023-06-01",
        )
        rows = [
            {
                "serialnumber": self.one(
                    *[str(self.number(700))] * 20, "0", _LONG_SERIAL + "1"
                ),
                "cost": self.money(),
                "ponum": self.respelt(f"PO{self.random.randrange(5)}"),
                "product": self.respelt(f"P{self.random.randrange(4)}"),
                "receivedate": self.one(*dates, "2024-02-01"),
                "qtyreceived": self.one(*[1] * 9, 2),
                "ismexicoserial": self.one(0, 0, 1, 2),
            }
            for _ in range(1400)
        ]
        return self.with_copies(rows)

    def po_lines(self) -> list[dict]:
        def pick_style(index: int) -> str | None:
            return (
                self.one(*_STYLES, "", " ")
                if index < 45
                else self.one(f"z {self.number(60)}")
            )

        def make_factory_order(index: int) -> dict | None:
            order = {
                "fponum": self.one("F1", "F2"),
                "masterfponum": self.one("M1-US", "M2-US", "M1-MX", "m2-mx ", "M3"),
                "stylecode": pick_style(index),
                "fpostatus": self.one(*["Received"] * 5, "received"),
            }
            return self.one(order)

        return [
            {
                "id": i,
                "ponum": self.respelt(f"PO{self.random.randrange(5)}"),
                "productcode": self.respelt(f"P{i % 4 if i < 45 else i // 2}"),
                "stylecode": self.one(pick_style(i), nulls=0.3),
                "stylenum": self.one(" AB 1", "AB  2", "QQ 5", ""),
                "color": self.one("Red ", "Dusty Rose", ""),
                "factory_pos": self.one([make_factory_order(i) for _ in range(i % 3)]),
            }
            for i in range(80)
        ]

    def import_lines(self) -> list[dict]:
        rows = [
            {
                "entry_no": self.one("E1", "E2", "E3", f"E{i}", " "),
                "po_numbers": self.one("M1-US", "M2-US", "M1-MX", "", nulls=0.15),
                "stylecode": self.one(
                    *_STYLES[:2], *_STYLES[3:6], "EF-7", f"Y{i % 25}", " "
                ),
                "import_date": self.one(
                    "2016-02-29", "2022-01-01", "2023-12-01", nulls=0.15
                ),
                "hs_code": self.one(*_TARIFF_CODES * 3, "6104100001", "6104.10.0001\n"),
                "hs_code2": self.one("", "9903.88.15"),
                "adv_rate": self.one("0", "0.165", "0.32", "-0.1", nulls=0.15),
                "adv_rate2": self.one("0.075"),
                "unit_1": self.one("DOZ", "NO"),
                "description": self.one(*_TEXTS),
            }
            for i in range(220)
        ]
        duty_free = {
            **rows[0],
            "stylecode": "GH-9",
            "hs_code": _TARIFF_CODES[0],
            "adv_rate": "0",
        }
        disallowed = {**rows[0], "stylecode": "CD-E", "hs_code": "0000.00.0000"}
        return self.with_copies([*rows, duty_free, disallowed])

    def import_quantities(self) -> list[dict]:
        rows = [
            {
                "line_id": i,
                "entry_no": self.one("E1", "E2", "E3", " "),
                "stylecode": self.one(*_STYLES),
                "pieces": self.one(-1, 0, 1, 2, 3),
            }
            for i in range(150)
        ]
        return self.with_copies(rows)

    def claim_history(self) -> list[dict]:
        dates = (
            "2021-02-28",
            "2021-03-01",
            "2023-09-30",
            "2023-10-01",
            "2023-12-31",
            "2024-01-01",
        )
        rows = [
            {
                "book": self.random.choice(
                    ["ledger", "ledger", "ledger", "filed", "draft"]
                ),
                "pull_date": self.random.choice(
                    ["2024-04-11", "2024-05-01", "2024-05-01"]
                ),
                "exporter": self.one("Shop"),
                "exportdate": self.random.choice([*dates, *dates[3:5] * 3]),
                "carrier": "Air",
                "trackingnumber": self.one("T1", "T2", "T17", "T900", "", " "),
                "destination": self.one("FR", "JP", "CA", "PR", "MX", "ca"),
                "productcode": self.one("P0", "P1"),
                "invoice": self.invoice(),
                "serialnumber": f"s{self.one(0, *[self.random.randrange(700)] * 12, nulls=0)}",
                "tracking2": "",
                "qty": 1,
                "unitofmeasure": "PCS",
                "hs_code": self.one(*_TARIFF_CODES),
                "description": self.one(*_TEXTS),
                "exportprice": self.money(),
                "entry_no": self.one("E1", "E2", f"E{self.number(260)}"),
                "substituted": self.random.randrange(2),
                "importdescription": self.one(*_TEXTS),
            }
            for _ in range(700)
        ]
        repulled_rows = [{**row, "pull_date": "2024-04-11"} for row in rows[:80]]
        return self.with_copies(rows + repulled_rows)

    def lookups(self) -> list[dict]:
        def make_rows(kind: str, columns: str, *rows: tuple) -> list[dict]:
            return [
                {"kind": kind, **dict(zip(["code", *columns.split()], row))}
                for row in rows
            ]

        def pick_rate() -> str | None:
            return self.one("0.5", "0.9", "1", nulls=0.2)

        return [
            *make_rows(
                "site",
                "sitename report_siteflag",
                *[("web", "Shop", "R"), ("web", "Outlet", None)],
                *[("app", None, "F"), (None, "X", "X")],
            ),
            *make_rows(
                "country",
                "countrycode us",
                *[
                    ("Home", "US", 1),
                    ("France", "FR", 0),
                    ("Japan", "JP", 0),
                    ("Japan", None, 0),
                ],
                *[("Canada", "CA", 0), ("Puerto Rico", "PR", 0), ("Nameless", None, 0)],
                *[("Twice", "TW", 0), ("Twice", "AA", 1), ("Unsure", "UN", None)],
                *[("Unsure", "AA", 1), (None, "ZZ", 0)],
            ),
            *make_rows("tariff", "", *[(code,) for code in (*_TARIFF_CODES * 2, None)]),
            *make_rows(
                "target",
                "pfraudrange r_dom_target r_intl_target f_dom_target f_intl_target",
                *[
                    (report, band, pick_rate(), pick_rate(), pick_rate(), pick_rate())
                    for report in ("CB", "OPS")
                    for band in (1, 2, 2, 3, None)
                ],
            ),
            *make_rows(
                "fx",
                "updatedate feedname rate",
                *[
                    (
                        self.one("EUR", "GBP", "USD"),
                        self.one(
                            "2017-01-02", "2023-10-01", "2023-10-02", "2024-05-01"
                        ),
                        self.one("a", "b", nulls=0.2),
                        self.one("0.8", "0.9", "0", "-1", nulls=0.15),
                    )
                    for _ in range(40)
                ],
            ),
            *make_rows(
                "cost",
                "yr mo gateway payment region pfraudrange cb_count cb_cost",
                *[
                    (
                        self.one("R", "F"),
                        self.one(2017, 2023, 2023, 2024, 0, 99999),
                        self.one(5, 6, 7, 10, 10, 0, 13),
                        self.one("Direct"),
                        self.one("Credit"),
                        self.one("US", "INTL"),
                        self.number(4),
                        self.number(9),
                        self.money(),
                    )
                    for _ in range(200)
                ],
            ),
            *make_rows(
                "alias",
                "label",
                ("Kit", "Kit Vale"),
                ("Kit", "Kit Dale"),
                ("J.P.Roe", None),
            ),
            *make_rows(
                "reason",
                "label",
                ("R_F01", "Fraud"),
                ("R_F01", "Abuse"),
                ("R_C01", None),
            ),
        ]
