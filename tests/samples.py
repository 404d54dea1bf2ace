"""Synthetic test inputs. All prices, orders and headlines are fictional, and the invalid records are intentional."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import numpy as np

from signalcast.models.params import EVENT_PARAMS, MOVEMENT_PARAMS
from signalcast.period import HOUR, Period
from signalcast.plans.training import TrainingConfig
from tests.building import utc_ts

OPEN_ORDER_CLOSE_TIME = "1/1/0001 12:00:00 AM"
CLOSED_ORDER_CLOSE_TIME = "3/5/2019 1:00:00 PM"


def add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def make_bar_row(ticker: str, timestamp: datetime, close: float) -> tuple:
    return ticker, int(f"{timestamp:%Y%m%d}"), int(f"{timestamp:%H%M%S}"), close


def make_order_row(
    order_id,
    side,
    lots,
    open_time,
    close_time=CLOSED_ORDER_CLOSE_TIME,
    pair="AAABBB",
    exported="2019-02-01",
) -> tuple:
    return (
        order_id,
        pair,
        side,
        None if lots is None else Decimal(lots),
        open_time,
        close_time,
        1.0,
        utc_ts(exported),
    )


def make_article_row(
    article_id,
    title,
    crawled,
    site="a.example",
    lang="english",
    kind="news",
    places=("australia",),
) -> tuple:
    published = "2019-01-01T09:00:00.25Z"
    fetched_at = utc_ts("2019-01-01 17:00")
    return (
        article_id,
        site,
        None,
        title,
        "body",
        lang,
        kind,
        places,
        published,
        crawled,
        fetched_at,
    )


def make_unused_terms(count: int) -> list[tuple[str, str]]:
    return [("unused", f"Unused {index}") for index in range(count)]


BARS = [
    ("AAABBB", 20180930, 235900, 0.9),
    ("AAABBB", 20181001, 0, 1.0),
    ("AAABBB", 20181001, 100, 7.0),
    ("AAABBB", 20190101, 100000, 1.1),
    ("AAABBB", 20190101, 110000, 1.3),
    ("AAABBB", 20190101, 110000, 1.2),
    ("AAABBB", 20190101, 110000, nan),
    ("AAABBB", 20190101, 120000, 0.0),
    ("AAABBB", 20190101, 125959, 5.0),
    ("AAABBB", 20190101, 125960, 6.0),
    ("AAABBB", 20190101, 150000, -0.3),
    ("AAABBB", 20190331, 230000, 1.4),
    ("AAABBB", 20190401, 0, 9.0),
    ("aaabbb", 20190101, 100000, 2.0),
    ("aaabbb", 20190101, 130000, 2.0),
    ("", 20190102, 0, 3.0),
    ("OFFHR ", 20190101, 3000, 1.0),
    ("EARLY", 20160229, 0, 1.0),
    ("LATER", 20190402, 10000, 1.0),
    ("FAULTY", 20190229, 0, 1.0),
    ("FAULTY", 20190101, 240000, 1.0),
    ("FAULTY", 20190101, 6000, 1.0),
    ("FAULTY", 20190101, -100, 1.0),
    ("FAULTY", 190101, 0, 1.0),
    ("FAULTY", 2**31 - 1, -(2**31), 1.0),
    ("FAULTY", 20190101, 0, inf),
    ("FAULTY", None, None, None),
    (None, 20190101, 0, 1.0),
]

ORDERS = [
    make_order_row(
        1,
        "Buy",
        "0.5",
        "1/1/2019 5:59:59 PM",
        OPEN_ORDER_CLOSE_TIME,
        exported="2019-01-02",
    ),
    *[make_order_row(1, "Buy", "0.5", "1/1/2019 5:59:59 PM", exported="2019-03-06")]
    * 2,
    make_order_row(2, "Sell", "0.00001", "1/1/2019 5:00:00 PM", exported="2019-03-01"),
    make_order_row(3, "Sell", "0", "1/1/2019 6:00:00 PM", "1/1/2019 1:00:00 AM"),
    make_order_row(3, None, None, None, None, exported="2019-03-01 00:00:01"),
    make_order_row(4, "Buy", "0", "01/01/2019 06:30:00 PM", exported="2019-03-02"),
    *[
        make_order_row(
            -(2**63),
            "Buy",
            "9999999999999.99999",
            "1/2/2019 12:30:00 AM",
            pair="000123",
        )
    ]
    * 12,
    make_order_row(2**63 - 1, "Sell", "-1", "1/2/2019 12:30:00 PM", pair="A/B=+%"),
    make_order_row(5, "Sell", "1", "2/29/2016 1:00:00 AM", pair=""),
    *(
        make_order_row(6 + index, side, "1", "1/1/2019 5:00:00 PM")
        for index, side in enumerate(["buy", "Buy ", "Balance"])
    ),
    *(
        make_order_row(10 + index, "Buy", "1", open_time)
        for index, open_time in enumerate(
            [
                "2/30/2019 9:15:00 AM",
                "1/1/2019 13:00:00 PM",
                "1/1/2019 0:10:00 AM",
                "1/1/2019 5:00:00 pm",
            ]
            + [
                " 1/1/2019 5:00:00 PM",
                "1/1/2019 5:00:00 PM\n",
                "1/1/19 5:00:00 PM",
                "1/1/2019 5:00:60 PM",
            ]
            + ["", OPEN_ORDER_CLOSE_TIME]
        )
    ),
    make_order_row(30, "Buy", "1", "1/1/2019 5:00:00 PM", "n/a"),
]

TERMS = [
    ("weather", "Global Warming"),
    ("unrest", "War"),
    ("unrest", "Protest "),
    ("unrest", ""),
    ("money_policy", "WAR"),
    ("money_policy", "C++"),
    ("money_policy", "U.S."),
    ("money_policy", 'Rate, "prime"'),
    ("money_policy", "war"),
    ("weather", "Ölpest"),
    ("weather", "Шторм"),
    ("weather", "Ölpest"),
    ("weather", "never seen"),
    ("weather", "\\E(x"),
    ("empty", ""),
]

ARTICLES = [
    *[make_article_row(1, "Global Warming report", "2019-01-01T12:10:00.000+02:00")]
    * 2,
    make_article_row(2, "WAR after war", "2019-01-01T10:59:59.999999Z"),
    make_article_row(2, "WAR after war", "2019-01-01T16:29:59.999999+05:30"),
    make_article_row(2, "post-war_years of protest", "2019-01-01T15:00:00Z", site=None),
    make_article_row(
        3,
        "war after War",
        "2019-01-01T06:00:00-05:00",
        site="",
        lang="ENGLISH",
        places=(None, "United States"),
    ),
    make_article_row(
        4,
        "protest over C++, c++x and the u.s.a",
        "2019-01-01T08:59:59.5Z",
        site="A.example",
    ),
    make_article_row(5, "ÖLPEST und Ölpest: ШТОРМ in the U.S.", "2018-09-30T22:30:00Z"),
    make_article_row(6, "war2 2war éwar uxsx \\e(x", "2018-09-30T23:30:00Z"),
    make_article_row(
        7, "filler " * 3000 + "\U0001f30a war\n", "2019-04-08T18:00:00.000001Z"
    ),
    make_article_row(8, "war at the cut-off", "2019-04-08T18:00:00Z"),
    make_article_row(9, 'rate, "prime" war', "2019-04-09T07:00:00Z"),
    make_article_row(10, "war", "2019-01-01T11:00:00Z", lang="english "),
    make_article_row(11, "war", "2019-01-01T11:00:00Z", kind="blog"),
    make_article_row(12, "war", "2019-01-01T11:00:00Z", lang=None, places=None),
    make_article_row(13, "war", "2019-01-01T11:00:00Z", places=(None,)),
    make_article_row(14, None, "2019-01-01T11:00:00Z"),
    make_article_row(15, "", "2019-01-01T11:00:00Z"),
    *(
        make_article_row(20, "war without a time", crawled)
        for crawled in [
            "2019-02-30T10:00:00Z",
            "2019-01-01T10:00:00",
            "2019-01-01 10:00:00Z",
            "2019-01-01T24:00:00Z",
        ]
        + ["2019-01-01T10:00:00Z\n", "2019-01-01", "", None]
    ),
]

HOURLY_INTEREST = [
    (geo, keyword, utc_ts(hour), interest, is_partial)
    for geo, keyword, hour, interest, is_partial in [
        ("US", "War", "2019-01-01 00:00", "30", False),
        ("US", "War", "2019-01-01 00:00", "10.0", True),
        ("US", "War", "2019-01-01 00:00", "n/a", False),
        ("US", "War", "2019-01-01 11:00", "007", None),
        ("US", "War", "2019-01-01 12:00", "999", False),
        ("US", "War", "2019-01-02 05:00", "<1", False),
        ("US", "War", "2019-01-02 06:30", "9", False),
        ("US", "War", "2019-01-02 23:00", "2", False),
        ("US", "War", "2019-01-04 00:00", "3", True),
        ("US", "War", "2019-01-04 01:00", "99", True),
        ("US", "WAR", "2019-01-01 00:00", "5", False),
        ("US", "war", "2018-09-30 23:00", "6", False),
        ("US", "Protest ", "2019-01-01 00:00", "8", False),
        ("G B+", 'Rate, "prime"', "2019-01-31 23:00", "2", False),
        ("", "Шторм", "2019-01-01 00:00", "4", False),
        *(
            ("US", "War", "2019-01-01 03:00", text, False)
            for text in ["1000", "1.5", "-1", " 1", "1\n", "", None]
        ),
    ]
]

DAILY_INTEREST = [
    ("US", "War", date(2019, 1, 1), "49"),
    ("US", "War", date(2019, 1, 1), "50"),
    ("US", "War", date(2019, 1, 3), "<1"),
    ("US", "War", date(2019, 1, 4), "20.0"),
    ("US", "War", date(2019, 1, 9), "n/a"),
    ("US", "WAR", date(2019, 1, 1), "2"),
    ("US", "Protest ", date(2018, 12, 31), "1"),
    ("US", "Protest ", date(2019, 3, 31), "1"),
    ("US", "Ölpest", date(2018, 1, 1), "7"),
    ("US", "unreadable", date(2019, 1, 1), None),
    ("G B+", 'Rate, "prime"', date(2019, 1, 31), "100"),
    ("G B+", 'Rate, "prime"', date(2019, 2, 1), "100"),
    ("G B+", "U.S.", date(2019, 2, 3), "1"),
    ("", "Шторм", date(2019, 1, 1), "3"),
]

FORECASTS = [
    (model, ticker, utc_ts(hour), split, event_prob, probs)
    for model, ticker, hour, split, event_prob, probs in [
        ("a", "AAABBB", "2018-10-01 00:00", "train", 0.0, [0.4, 0.4, 0.2]),
        ("a", "AAABBB", "2019-01-01 09:00", "train", 0.6, [0.2, 0.4, 0.4]),
        *[("a", "AAABBB", "2019-01-01 10:00", "train", 0.6, [0.2, 0.5, 0.3])] * 2,
        ("a", "AAABBB", "2019-01-01 10:00", "train", nan, [0.2, nan, 0.3]),
        ("a", "AAABBB", "2019-01-01 11:00", "train", 7.5, [-3.0, -2.0, -1.0]),
        ("a", "AAABBB", "2019-01-01 12:00", "train", -2.0, [0.1, 0.2]),
        ("a", "AAABBB", "2019-01-01 13:00", "train", -0.0, [-0.0, 0.0, -1.0]),
        ("a", "AAABBB", "2019-01-01 12:00", "test", 0.9, [0.1, 0.2, 0.7]),
        ("b", "aaabbb", "2019-01-01 12:00", "test", 0.1, [0.5, 0.2, 0.3]),
        ("b", "AAABBB", "2019-01-01 12:30", "test", 0.1, [0.5, 0.2, 0.3]),
        ("b", "AAABBB", "2019-04-01 00:00", "test", 0.1, [0.5, 0.2, 0.2, 0.1]),
        ("c", "NOBARS", "2019-01-01 12:00", "test", 0.1, [0.5, 0.2, 0.3]),
        *(
            ("c", "AAABBB", "2019-01-01 12:00", "test", inf, probs)
            for probs in [None, [], [None, 0.5, 0.5], [inf, 0, 0]]
        ),
    ]
]

PRICE_HEADER = "<TICKER>,<DTYYYYMMDD>,<TIME>,<CLOSE>"
ORDER_HEADER = "Order;Command;Volume;OpenTime;CloseTime"
ARTICLE_JSON = json.dumps(
    {
        "title": 'Ö "war"\n',
        "article_id": 1,
        "crawled": "2019-01-01T12:10:00.5+02:00",
        "locations": [None, "x"],
        "extra": {},
    }
)
BLANK_ARTICLE_JSON = json.dumps({"site": "", "locations": []})

RAW_FILES = {
    "prices/d1/AAABBB.txt": f"\n\r\n{PRICE_HEADER}\r\nAAABBB,20190101,110000,1.25\r\n\r\n"
    "AAABBB,20190101,110000,1.26\r\n"
    "AAABBB,20190101,100,1e0\r\nAAABBB,20190101,100000,1.1\r\nNEWNEW,20190101,0,.5\r\nOFFNEW,20190101,100,5",
    "prices/d1/faults.txt": f"{PRICE_HEADER}\n,20190101,0,1\nX,20190230,0,1\nX,20190101,1000000,1\nX,20190101,0,NaN\n"
    f"X,20190101,0,1e999\nX,20190101,0,1d\nX,20190101,0, 1\nX,20190101,0\nX,20190101,0,1,\n \n{PRICE_HEADER}\n",
    "prices/d2/moved.txt.bak": "<CLOSE>,<OPEN>,<TIME>,<TICKER>,<DTYYYYMMDD>\n4.5,,130000,AAABBB,20190101\n",
    "prices/d2/lacking.txt": "<TICKER>,<DTYYYYMMDD>,<TIME>\nAAABBB,20190101,0\n",
    "prices/d2/header.txt": PRICE_HEADER,
    "prices/d2/blank.txt": "\n\r\n",
    "prices/d2/empty.txt": "",
    "orders/d1/AAABBBx Orders.csv": f"{ORDER_HEADER}\n1;Buy;0.5;n/a;{OPEN_ORDER_CLOSE_TIME}\n1;Buy;0.5;n/a;{OPEN_ORDER_CLOSE_TIME}\n-2;;1;;\n"
    f"{2**63};Buy;1;;\n1.0;Buy;1;;\n3;Buy;10000000000000;;\n4;Buy;1,5;;\n5;Buy;1;\n6;Buy;0.000001;;\n",
    "orders/d1/AB Orders.csv": f"Price;{ORDER_HEADER}\r\n1;6;Sell ;2;a;b\r\n",
    "orders/d2/AAABBB Orders.csv": f"{ORDER_HEADER}\n"
    + f"7;Buy;2;1/1/2019 5:00:00 PM;{CLOSED_ORDER_CLOSE_TIME}\n" * 2,
    "orders/d3/AAABBB Orders.csv": f"{ORDER_HEADER}\n8;Sell;0;1/1/2019 5:30:00 PM;{CLOSED_ORDER_CLOSE_TIME}\n",
    "orders/d1/CCCDDD Orders.csv": "Order;Command;Volume\n1;Buy;1\n",
    "orders/d1/AAABBB Orders.csv.bak": f"{ORDER_HEADER}\n1;Buy;1;;\n",
    "hourly/d1/US/War.csv": "\ndate,War,isPartial\n2019-01-01 00:00:00,1,False\n\n2019-01-01 00:00:00,<1,\n"
    "2019-01-01 01:00:00,2.0,True\n2019-01-01 02:00,1,False\n2019-01-01 03:00:00,1\n2019-01-01 04:00:00,1.5,False",
    "hourly/d1/G B/C++ U.S. 5%.csv": "2019-01-01 00:00:00,1,False\r\n2019-01-01 00:30:00,2,False\r\n",
    "hourly/d1/US/Шторм .csv": "date,x,isPartial\n2019-01-01 00:00:00,3,False\n",
    "hourly/d1/US/Empty.csv": "",
    "hourly/d1/shallow.csv": "date,x,isPartial\n2019-01-01 00:00:00,3,False\n",
    "daily/d1/US/Protest /multiTimeline.csv": "Scope: all\r\n\r\nDay,x\r\n2019-01-01,5\r\n2019-01-01,<1\r\n"
    "2019-02-30,1\r\n2019-1-1,1\r\n2019-01-02,1,\r\n",
    "daily/d1/US/War/multiTimeline.csv": "Scope: all\n\nDay,x\n2018-12-30,7\n",
    "daily/d2/US/War/multiTimeline.csv": "Scope: all\n\nDay,x\n2019-01-09,8\n2019-01-01,4\n",
    "daily/d3/US/War/multiTimeline.csv": "Scope: all\n\nDay,x\n2019-01-01,9\n",
    "daily/d1/US/C++/multiTimeline.csv": "2019-01-01,1\n2019-01-02,2\n2019-01-03,3",
    "daily/d1/US/Short/multiTimeline.csv": "Scope: all\n\n",
    "daily/d1/US/Other/other.csv": "Scope: all\n\nDay,x\n2019-01-01,5\n",
    "keywords/d1/keyword.txt": "Old\n",
    "keywords/d2/keyword.txt": "\nWAR\r\nAfter\nwar\nProtest \n \na, b\nШТОРМ",
    "news/d1/merged_0.json": " [ ]\n",
    "news/d1/merged_1.json": f'[\n{ARTICLE_JSON},\n{ARTICLE_JSON}, {{}}, null, {{"article_id": "x", "title": "kept"}}]\n',
    "news/d1/merged_cut.json": f"[{ARTICLE_JSON}, {ARTICLE_JSON[:20]}",
    "news/d1/merged_open.json": f"[{ARTICLE_JSON}",
    "news/d1/merged_object.json": ARTICLE_JSON,
    "news/d1/merged_twice.json": f"[{ARTICLE_JSON}][{ARTICLE_JSON}]",
    "news/d1/merged_brace.json": f"[{ARTICLE_JSON}]}}",
    "news/d1/merged_field.json": '[{"article_id":1}],"x":1',
    "news/d1/merged_pair.json": '[{"article_id":1}],["x"]]',
    "news/d1/merged_texts.json": r'["{oops", "{\"article_id\": 1}", "\u007B}", {"title": "{\"{"}]',
    "news/d1/merged_quotes.json": "[{'title': 'x'}]",
    "news/d1/merged_null.json": "null",
    "news/d1/merged_empty.json": "",
    "news/d1/Merged_2.json": f"[{ARTICLE_JSON}]",
    "news/d1/News_money_policy_2019-01-01_06_00_00.json": f"[{ARTICLE_JSON}, {ARTICLE_JSON}, {BLANK_ARTICLE_JSON}]",
    "news/d1/News_unrest_2019-01-01_07_00_00.json": "[{}]",
    "news/d1/News_unrest_2019-01-01_08_00_00.json": f"[{ARTICLE_JSON},",
    "news/d1/News_unrest_2019-01-01_09_00_00.25.json": f"[{ARTICLE_JSON}]",
    "news/d1/News_unrest_2019-02-30_06_00_00.json": f"[{ARTICLE_JSON}]",
    "other/d1/readme.txt": "not a feed",
}


def make_landed_file_rows(
    contents_by_path: dict[str, str], landed_at: str = "2019-04-01", first_id: int = 1
) -> list[tuple]:
    return [
        (file_id, path.split("/")[0], path, utc_ts(landed_at), content)
        for file_id, (path, content) in enumerate(contents_by_path.items(), first_id)
    ]


EDGE_CASE_TABLES = {
    "price_bars": add_row_numbers(BARS),
    "trade_orders": ORDERS,
    "news_articles": ARTICLES,
    "keyword_terms": add_row_numbers(TERMS),
    "interest_hourly": add_row_numbers(HOURLY_INTEREST),
    "interest_daily": add_row_numbers(DAILY_INTEREST),
    "forecast_log": add_row_numbers(FORECASTS),
    "landed_files": make_landed_file_rows(RAW_FILES)
    + make_landed_file_rows(
        {"prices/d1/AAABBB.txt": f"{PRICE_HEADER}\nAAABBB,20190101,110000,8\n"},
        "2019-03-01",
        first_id=100,
    ),
}

MARKET_PERIOD = Period("2019-01-01 00:00", "2019-02-09 23:00")

# A few boosting rounds are enough to learn the synthetic signals.
MARKET_EVENT_SETUP = TrainingConfig(
    replace(EVENT_PARAMS, max_rounds=10, feature_share=0.5), MARKET_PERIOD
)
MARKET_MOVEMENT_SETUP = TrainingConfig(
    replace(MOVEMENT_PARAMS, max_rounds=25), MARKET_PERIOD
)


def generate_synthetic_market() -> dict[str, list[tuple]]:
    """Generate 40 days of data with learnable signals for two volatile pairs and one constant-price pair.

    A large price move occurs two hours after a headline containing "storm" (in the keyword list) or "strike" (not in it).
    Its direction matches the side of the order opened in the previous hour.
    """
    rng = np.random.default_rng(7)
    hours = [
        MARKET_PERIOD.start + index * HOUR for index in range(MARKET_PERIOD.n_hours)
    ]
    words = rng.choice(
        ["storm", "strike", "calm", "quiet"], len(hours), p=[0.25, 0.2, 0.3, 0.25]
    )
    articles = [
        make_article_row(
            index, f"{word} ahead", f"{hour - 2.5 * HOUR:%Y-%m-%dT%H:%M:%S}Z"
        )
        for index, (hour, word) in enumerate(zip(hours, words))
    ]
    bars = [make_bar_row("FLATLY", hour, 1.0) for hour in hours[::2]]
    orders = []
    for pair in ("AAABBB", "CCCDDD"):
        close = 100.0
        for hour, word in zip(hours, words):
            bars.append(make_bar_row(pair, hour, close))
            direction = rng.choice([1, -1])
            close += direction * (1.0 if word in ("storm", "strike") else 0.001)
            open_time = f"{hour + 6.5 * HOUR:%m/%d/%Y %I:%M:%S %p}"
            orders.append(
                make_order_row(
                    len(orders),
                    "Buy" if direction > 0 else "Sell",
                    "1",
                    open_time,
                    pair=pair,
                    exported=str(hour),
                )
            )
    return {
        "price_bars": add_row_numbers(bars),
        "trade_orders": orders,
        "news_articles": articles,
        "keyword_terms": add_row_numbers(
            [("weather", "Calm"), ("weather", "Storm"), ("unrest", "Absent")]
        ),
        "interest_hourly": add_row_numbers(
            [("US", "Storm", hour, str(rng.integers(100)), False) for hour in hours]
        ),
        "interest_daily": add_row_numbers(
            [("US", "Storm", hour.date(), "50") for hour in hours[::24]]
        ),
        "forecast_log": add_row_numbers(
            [
                (
                    "old",
                    pair,
                    hour - HOUR,
                    "train",
                    float(word in ("storm", "strike")),
                    [0.4, 0.3, 0.3],
                )
                for pair in ("AAABBB", "CCCDDD")
                for hour, word in zip(hours, words)
            ]
        ),
    }
