"""Small synthetic input tables that cover the edge cases their schemas allow.

Values are sampled from low-cardinality pools, so nulls, ties, duplicates and hot keys are common.
Sequence numbers have gaps wide enough to cross the block boundaries of the ordering operators.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import info, page

SOURCES = [
    ["ads"],
    ["ads"],
    ["mail", "ads"],
    ["ads", None, "mail"],
    ["ads", "ads"],
    [],
    [""],
    ["🌱"],
    ["Ａ"],
    None,
]
FIELDS = [
    "date",
    "account_id",
    "city",
    "spend",
    "clicks",
    "Spend",
    "ad_tags:x",
    "lead_tags:y",
    'odd,\\"',
    "",
    None,
]
PLATFORMS = [
    "facebook",
    "facebook",
    "facebook_old",
    "Facebook",
    "search",
    "video",
    "",
    None,
]
STATUSES = [200, 200, 200, 399, 400, 503, None]
PRODUCTS = ["a", "b", "A", "é", "", "x&amp;y"]
LINKS = [
    *(f"https://shop.example/product/{name}/" for name in PRODUCTS),
    "",
    "/a",
    "&lt;&quot;",
]
DST_TRANSITION_DATE = datetime(2020, 3, 8)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.pick = self.rng.choice

    def some(self, pool: list, max_size: int = 4) -> list | None:
        return (
            None
            if self.rng.random() < 0.1
            else self.rng.choices(pool, k=self.rng.randint(0, max_size))
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.rng.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.rng.sample(rows, len(rows))

    def time(self) -> datetime:
        days = self.pick([-70, -67, -40, -8, -1, 0, 0, 60])
        minutes = self.pick(range(0, 300, 50))
        return DST_TRANSITION_DATE + timedelta(days=days, minutes=minutes)

    def account_id(self) -> str | None:
        return self.pick([None, "", "007", "7", "7 ", *(f"a{i}" for i in range(40))])

    def filter_tree(self, depth: int = 0):
        if self.rng.random() < 0.5 + depth / 12:
            node_type = self.pick(["taxon_value"] * 4 + ["other"])
            return {
                "type": node_type,
                "taxon": self.pick(FIELDS),
                "operator": self.pick(["=", None]),
            }
        return {
            "type": "group",
            "clauses": [
                self.filter_tree(depth + 1) for _ in range(self.rng.randrange(4))
            ],
        }

    def request_log(self) -> list:
        def generate_shape() -> dict:
            optional = {
                name: self.pick([None, None, self.some(FIELDS, 1)])
                for name in ("extra", "comparison")
            }
            return {
                "sources": self.pick(SOURCES),
                "fields": self.some(FIELDS),
                **optional,
            }

        hot_shapes = [generate_shape() for _ in range(5)] + [
            {"fields": None},
            {"fields": ["city", "spend"]},
        ]
        rows = []
        for request_id in range(-5, 2500):
            tag_variant = {
                "sources": ["tags"],
                "fields": [f"ad_tags:{request_id % 20}"],
            }
            subrequest = {
                "properties": {"data_sources": self.pick(SOURCES)},
                "fields": self.some(FIELDS, 1),
            }
            payload = info(
                **(
                    self.pick([*hot_shapes, tag_variant])
                    if self.rng.random() < 0.55
                    else generate_shape()
                ),
                elapsed=self.pick([0, 5, 20000, 20000.5, "30000", -1, None, "n/a"]),
                filters=self.filter_tree(),
                later=self.some([subrequest, subrequest, None], 2) or [],
                status=self.pick(["successful"] * 15 + ["failed", None]),
                system=self.pick(["production_data"] * 15 + ["staging", None]),
            )
            text = self.pick([payload] * 30 + [None, "", "[]", payload[:-1]])
            created_at = self.time()
            loaded_at = created_at + timedelta(
                hours=self.pick([-300, 0, 0, 1, 24, 25, 900])
            )
            rows.append(
                (
                    request_id,
                    self.pick([1, 2, None]),
                    self.pick([created_at] * 20 + [None]),
                    loaded_at,
                    text,
                )
            )
        return self.with_copies(rows)

    def shape_exports(self) -> list:
        def generate_cell(items) -> str | None:
            text = json.dumps(
                items, indent=self.pick([None, 2, "\t"]), ensure_ascii=False
            )
            return self.pick([text] * 9 + [None, "", " "])

        nested = [*FIELDS, [], ["spend"]]
        return [
            (i * 7, generate_cell(self.pick(SOURCES)), generate_cell(self.some(nested)))
            for i in range(-9, 150)
        ]

    def cache_catalog(self) -> list:
        def generate_request():
            fields = self.some(FIELDS, self.pick([3, 3, 20]))
            fields = fields and self.pick(
                [fields, *[["date", *dict.fromkeys(fields), "account_id"]] * 3]
            )
            request = (
                self.pick([1, 2, None]),
                self.pick(["ads"] * 4 + ["ads, mail", "", None]),
                fields,
            )
            return self.pick([request] * 12 + [None, (None, None, None)])

        return [
            (i**3, self.pick([60, 600, None]), self.pick([9, None]), generate_request())
            for i in range(-20, 90)
        ]

    def field_taxonomy(self) -> list:
        dimensions = [
            (slug, "dimension") for slug in ("date", "account_id", "city", "city")
        ]
        metrics = [(slug, "metric") for slug in ("date", "spend", "ad_id", None)]
        return [*dimensions, *metrics, ("clicks", "Metric"), ("", None)]

    def latency_lines(self) -> list:
        def generate_csv_line() -> str:
            day = self.pick(
                [
                    "08/03/2020",
                    "08/03/2020",
                    '"01/01/2019"',
                    "31/02/2019",
                    "8/3/2020",
                    "",
                ]
            )
            source = self.pick(["ads", '"ads, mail"', '"q""q"', ""])
            cells = ["0", day, source, self.pick(["1", "2.50", "0", "1,5", "NaN"])]
            return ",".join(cells[: self.pick([4] * 8 + [3, 0])])

        return [
            (file_id, line_no, generate_csv_line())
            for file_id in (-1, 3, 20)
            for line_no in range(1, 30)
        ]

    def ad_accounts(self) -> list:
        company_ids = [1, 1, 1, 2, 3, -4, 5, None]
        rows = [
            (
                self.pick(company_ids),
                self.account_id(),
                self.pick(PLATFORMS),
                self.time(),
            )
            for _ in range(150)
        ]
        chain = [
            (100 - step // 2, f"chain{(step + 1) // 2}", "unruled", self.time())
            for step in range(14)
        ]
        return self.with_copies(
            [
                *rows,
                *chain,
                (1, "lonely", "unruled", self.time()),
                (999, None, None, self.time()),
            ]
        )

    def rule(self, rule_id) -> tuple:
        attachments = self.some(
            [
                None,
                *((self.account_id(), self.pick(["A", "P", None])) for _ in range(3)),
            ],
            3,
        )
        return (
            rule_id,
            self.pick(PLATFORMS),
            self.pick(["1", "1", "2", "-4", "01", " 3", None]),
            attachments,
        )

    def account_rules(self) -> list:
        return [self.rule(rule_id) for rule_id in range(-3, 25)]

    def rule_responses(self) -> list:
        def generate_rule_entry() -> dict:
            rule_id, platform, scope, attachments = self.rule(
                self.pick([1, 1, 2, 3, -4, None, "5", 6.5])
            )
            accounts = attachments and [
                item and {"account_id": self.pick(["a", "b", 7, None])}
                for item in attachments
            ]
            return {
                "id": rule_id,
                "platform": platform,
                "scope": self.pick([scope, 1]),
                "attachments": accounts,
            }

        def generate_body() -> str | None:
            text = json.dumps(
                {"data": [generate_rule_entry() for _ in range(self.rng.randrange(4))]}
            )
            return self.pick(
                [text] * 9 + [None, text[:-1], text + "x", '{"data": {}}', "[]"]
            )

        return [
            (
                i,
                self.pick([-1, 2, 3, 10]),
                self.time(),
                self.pick(STATUSES),
                generate_body(),
            )
            for i in range(70)
        ]

    def rule_calls(self) -> list:
        def generate_call(call_id: int) -> tuple:
            rule_id = self.pick(range(-3, 28))
            call_type = self.pick(["link", "link", "run", "other"])
            return (
                call_id,
                self.time(),
                rule_id,
                call_type,
                self.account_id(),
                self.pick(STATUSES),
            )

        return self.with_copies([generate_call(call_id) for call_id in range(130)])

    def page_snapshots(self) -> list:
        polls = {("hot", self.rng.randrange(-1500, 1500)) for _ in range(250)}
        polls |= {
            (
                self.pick(["a", "A", "", "sparse"]),
                self.rng.randrange(self.pick([9, 10**12])),
            )
            for _ in range(70)
        }
        rows = []
        for index, (site, poll_seq) in enumerate(sorted(polls | {("once", 1)})):
            links = self.some(LINKS)
            stored_at = DST_TRANSITION_DATE + timedelta(
                hours=index // 2 + self.pick([0] * 6 + [2, 30])
            )
            html = None if links is None else page(*links)
            rows.append(
                (site, poll_seq, self.time(), stored_at, self.pick(STATUSES), html)
            )
        return self.with_copies(rows)

    def link_archives(self) -> list:
        return [
            ("hot", str(LINKS[:2])),
            ("a", None),
            ("", ""),
            ("once", "[]"),
            ("closed", "['x, y', \"it's\"]\n"),
        ]
