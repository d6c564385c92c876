"""Generate small tables of edge cases. All values are synthetic, many deliberately malformed.

Low-cardinality ids and timestamps within a second of the jobs' thresholds make ties, duplicates
and boundary cases common. Keys are skewed: one customer and one application each account for
about a third of the rows.
"""

import json
import random

from loanflow.schemas import APPLICATION_COLUMNS, CALL_COLUMNS
from tests.support import at, event_time, iso_time, message

_BOUNDARY_SECONDS = (
    0,
    0,
    300,
    600,
    3600,
    7200,
    24 * 3600,
    48 * 3600,
    72 * 3600,
    168 * 3600,
)
_EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "12,500",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        "1e999",
        "٣",
        "1_0",
    ),
    *(
        "-600",
        "-0",
        " 42 ",
        "+7.9",
        "-7.9",
        ".5",
        "5.",
        "1.5e3",
        "2147483648",
        "-2147483648.5",
    ),
)
_EDGE_CASE_TIMESTAMPS = (
    *(None, "", "pending", "2026-05-01", "2026-02-30 10:00:00", "2026-05-01 24:00:00"),
    *(
        "2026-05-01 10:00:60",
        "2026-5-1 10:00:00",
        "2026-05-01 10:00:00.5",
        "0000-01-01 00:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "2026-03-08 02:30:00",
        "2026-11-01 03:45:00",
    ),
)
_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "é😀",
    "Ａ",
    'say "no", twice',
    "back\\slash",
    "two\nlines",
)
_DURATIONS = (None, -1, 0, 1, 4, 5, 300, 300, 900, 901, 86400, 2**32 - 1)
_EDGE_CASE_INTEGERS = (None, "500", "", 1.5, 2.0, 2**31, -5, [1], True)
_EDGE_CASE_LISTS = ("passport", {"type": "passport"}, [{}])
_NON_OBJECT_PAYLOADS = (None, b"", b" ", b"null", b"5", b"\x80\x81")
_DECISIONS = ("approved", "rejected", "manual_review")
_CODES = {
    "region_code": ("north", "south"),
    "product_type": ("cash_loan", "mortgage"),
    "risk_level": ("low", "medium", "high"),
    "decision_status": _DECISIONS,
    "channel": ("web", "kiosk"),
    "campaign_type": ("deposit", "insurance", "cash_loan"),
    "call_status": ("answered", "answered", "missed", "busy"),
    "client_response": ("interested", "interested", "callback", "no_response"),
}


class _RecordGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def code(self, field):
        valid_code = self.choice(_CODES[field])
        return self.mostly(
            valid_code,
            (*_EDGE_CASE_TEXTS, valid_code.upper(), f" {valid_code} ", "Kiosk"),
        )

    def key(self, prefix, cardinality):
        number = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        edge_cases = (
            None,
            "",
            prefix,
            f"{prefix.upper()}1",
            f"{prefix}01",
            f"{prefix}1\n",
            f" {prefix}1",
        )
        return self.mostly(f"{prefix}{number}", (*edge_cases, "😀", "Ａ"), 0.1)

    def instant(self):
        offset_seconds = self.choice(_BOUNDARY_SECONDS) + self.choice((-1, 0, 0, 1))
        return at(offset_seconds, days=self.choice((0, 0, 6, 22)))

    def iso_time(self, timestamp):
        edge_cases = [
            text and text.replace(" ", "T") + "Z" for text in _EDGE_CASE_TIMESTAMPS
        ]
        return self.mostly(iso_time(timestamp), (*edge_cases, event_time(timestamp)))

    def number(self, *values):
        return self.mostly(str(self.choice(values)), _EDGE_CASE_NUMBERS)

    def flag(self):
        edge_cases = (None, "", " TRUE ", "False", "yes", "1", "t", "true\n", "falſe")
        return self.mostly(self.choice(("true", "false")), edge_cases)

    def application(self):
        return {
            "application_id": self.key("app_", 900),
            "event_time": self.mostly(
                event_time(self.instant()), _EDGE_CASE_TIMESTAMPS
            ),
            "customer_id": self.key("cust_", self.choice((12, 400))),
            **{name: self.code(name) for name in APPLICATION_COLUMNS if name in _CODES},
            "requested_amount": self.number(1000, 1000, 2500.25),
            "term_months": self.number(12, 12, 24),
            "credit_score": self.number(
                299, 300, 349, 350, 579, 580, 719, 720, 850, 851
            ),
            "approved_amount": self.number(0, 1000, 2500.25),
            "employee_review_flag": self.flag(),
            "processing_time_sec": self.number(1, 20, 180, 65535, 65536, -3),
        }

    def call(self, call_id):
        return {
            "call_id": call_id,
            "call_time": self.iso_time(self.instant()),
            "client_id": self.key("client_", self.choice((12, 400))),
            **{name: self.code(name) for name in CALL_COLUMNS if name in _CODES},
            "duration_sec": self.choice(_DURATIONS),
            "follow_up_required": self.flag(),
        }

    def call_line(self, existing_calls):
        record = (
            self.choice(existing_calls)
            if self.random() < 0.2
            else self.call(self.key("call_", 700))
        )
        edge_cases = (
            None,
            "",
            " 007 ",
            "+5",
            "-0",
            "4.0",
            "4294967296",
            "9" * 30,
            "1e2",
            " ",
        )
        return {
            **record,
            "duration_sec": self.mostly(str(record["duration_sec"]), edge_cases),
        }

    def documents(self):
        def make_document():
            doc_type = self.mostly(
                self.choice(("passport", "payslip")), _EDGE_CASE_TEXTS
            )
            status = self.mostly(
                self.choice(("verified", "pending", "rejected")), _EDGE_CASE_TEXTS
            )
            return self.mostly({"type": doc_type, "status": status}, (None,))

        return self.mostly([make_document() for _ in range(self.randrange(4))], (None,))

    def message_value(self, received_at):
        def make_int(*values):
            return self.mostly(self.choice(values), _EDGE_CASE_INTEGERS)

        def make_struct(**fields):
            return self.mostly(fields, (None, "text", "", 7, [fields], {}), 0.08)

        submitted_at = at(
            (received_at - at()).total_seconds()
            - self.choice((-1, 0, 0, 300, 7200, 7201))
        )
        fields = {
            "application_id": self.mostly(self.key("loan_", 120), (17, True), 0.02),
            "customer": make_struct(
                customer_id=self.key("cust_", 12), region=self.code("region_code")
            ),
            "loan": make_struct(
                amount=make_int(1000, 2**31 - 1), term_months=make_int(12, 12, 24)
            ),
            "scoring": make_struct(
                score=make_int(579, 580, 719, 720), risk_level=self.code("risk_level")
            ),
            "documents": self.mostly(self.documents(), _EDGE_CASE_LISTS, 0.05),
            "decision_status": self.code("decision_status"),
            "submitted_at": self.iso_time(submitted_at),
        }
        extra_fields = (
            {"Loan": 1},
            {"x1": [[-1e-7, None], {'a"b:': [{}]}, '"k": 5']},
            {"_fault": "x"},
        )
        fields |= self.mostly({}, extra_fields)
        sampled_fields = [item for item in fields.items() if self.random() > 0.03]
        self.shuffle(sampled_fields)
        json_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.choice((None, 1)),
        }
        payload = json.dumps(dict(sampled_fields), **json_options).encode()
        truncated = payload[: self.randrange(len(payload))]
        malformed = (*_NON_OBJECT_PAYLOADS, b"[" + payload + b"]", truncated, truncated)
        return self.mostly(payload, malformed)

    def messages(self, min_count):
        log, offsets = [], {0: 65500, 1: 0, 7: 2**40}
        while len(log) < min_count:
            received_at = self.instant()
            payload = self.message_value(received_at)
            seconds = (received_at - at()).total_seconds() + self.choice(
                (0, 0, 0, 0.001)
            )
            for _ in range(self.choice((1, 1, 1, 2, 4))):
                partition = self.choice(list(offsets))
                offsets[partition] += self.choice((1, 1, 1, 1, 2, 5, 70000))
                log.append(message(offsets[partition], payload, at(seconds), partition))
                seconds += self.choice((0, 1, 599, 600, 600.001, 1200))
        return log

    def file_content(self):
        columns = self.sample(APPLICATION_COLUMNS, self.mostly(14, (12, 13)))
        columns += self.mostly([], (["Note"], ["zeta", "Älpha"]))

        def format_csv_line(fields):
            sanitized = (
                (text or "").replace('"', "").replace("\n", "") for text in fields
            )
            return ",".join(
                f'"{t}"' if "," in t or self.random() < 0.1 else t for t in sanitized
            )

        lines = self.mostly([], ([""],)) + [
            format_csv_line(self.mostly(n, (n.upper(),)) for n in columns)
        ]
        for _ in range(self.choice((0, 1, 2, 8))):
            record, extra_values = self.application(), ("x", "3000000000", "9" * 20)
            fields = [record.get(name, self.choice(extra_values)) for name in columns]
            malformed_rows = (fields[:5], [*fields, "surplus"], [], [""] * len(columns))
            lines.append(format_csv_line(self.mostly(fields, malformed_rows)))
        line_ending = self.choice(("\n", "\r\n"))
        return self.mostly(
            line_ending.join(lines) + self.choice(("", line_ending)),
            ("", "\r\n\n"),
            0.08,
        )

    def outdated(self, call):
        return {
            **call,
            **dict(self.sample(list(self.call(call["call_id"]).items()), 2)),
        }

    def outbox_row(self, loan_no):
        numbers = (None, -1, 700, 2**31 - 1)
        return {
            "loan_no": loan_no,
            "customer_id": self.key("cust_", 12),
            **{
                name: self.code(name)
                for name in ("region_code", "risk_level", "decision_status")
            },
            **{
                name: self.choice(numbers)
                for name in ("amount", "term_months", "score")
            },
            "documents": self.documents(),
            "submit_offset_sec": self.choice(
                (None, 0, 61, -4_656_600, -2 * 10**9, 10**11)
            ),
        }


def generate_edge_case_tables(seed=1):
    """Generate a list of records for each input table, keyed by table name."""
    generator = _RecordGenerator(seed)
    later_generator = _RecordGenerator(seed + 1)
    applications = [generator.application() for _ in range(500)]
    calls = [generator.call(f"call_{number}") for number in range(500)]
    contents = [generator.file_content() for _ in range(50)]
    changed_calls = [generator.outdated(call) for call in calls]
    null_record = dict.fromkeys(APPLICATION_COLUMNS)
    return {
        "loan_applications": [*applications, *applications[:20], null_record],
        "application_updates": [
            {
                "update_seq": seq,
                "delivered_at": generator.instant(),
                **generator.application(),
            }
            for seq in generator.sample(range(1000), 250)
        ],
        "application_files": [
            {
                "file_name": f"file_{number}.csv",
                "delivered_at": generator.instant(),
                "content": content,
            }
            for number, content in enumerate(contents + contents[:8])
        ],
        "message_outbox": [
            generator.outbox_row(number) for number in (*range(60), 123456789012)
        ],
        "loan_messages": generator.messages(700),
        "campaign_calls": calls,
        "campaign_calls_later": [
            *calls[40:300],
            *changed_calls[300:480],
            later_generator.call("new"),
        ],
        "call_imports": [
            {
                "import_seq": seq,
                "imported_at": generator.instant(),
                **generator.call_line(calls),
            }
            for seq in generator.sample(range(1000), 400)
        ],
        "calls_export": [
            *calls[50:400],
            *changed_calls[350:],
            *calls[50:60],
            *[generator.call("gone")] * 2,
        ],
        "allowed_codes": [
            {"field_name": field, "code": code}
            for field, codes in _CODES.items()
            for code in sorted({*codes, codes[0].title()})
        ],
    }
