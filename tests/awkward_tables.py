"""Small test tables covering the edge cases that production data may contain.

All data is synthetic, including the deliberately corrupted lines and API responses.
Values come from small pools, so that ties, duplicates and boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us")
_GRADE_TYPE = pa.struct({"name": pa.string(), "cutoff": pa.float64()})
_STANDARDS_TYPE = pa.list_(
    pa.struct({"id": pa.int64(), "title": pa.string(), "scheme": pa.list_(_GRADE_TYPE)})
)
_TYPES = {
    "": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "time": TIMESTAMP_TYPE,
    "standards": _STANDARDS_TYPE,
    "term": pa.struct({"name": pa.string(), "sis_term_id": pa.string()}),
}

TABLE_SCHEMAS = {
    "requests": "id ts:time timestamp_day user_id:long course_id:long session_id url controller "
    "http_method http_status:long user_agent remote_ip dump_seq:int",
    "dump_lines": "file_name line_no:long table_name dump_seq:int raw_line",
    "request_lines": "file_name line_no:long table_name dump_seq:int raw_line",
    "request_archive": "user_id:long course_id:long timestamp_day requests:long",
    "schema_catalog": "schema_version:long published_at:time schema_json",
    "user_dim": "id:long local_id:long global_id name sortable_name",
    "pseudonym_dim": "id:long local_id:long user_id:long sis_user_id unique_name "
    "last_request_at:time last_login_at:time current_login_at:time",
    "enrollment_term_dim": "id:long local_id:long name date_start:time date_end:time sis_source_id",
    "course_section_dim": "id:long local_id:long course_id:long enrollment_term_id:long name "
    "sis_source_id",
    "enrollment_dim": "id:long local_id:long course_section_id:long role_id:long type "
    "workflow_state course_id:long user_id:long last_activity_at:time",
    "accounts": "id:long parent_account_id:long name grading_standards:standards",
    "courses": "id:long account_id:long name code term:term grading_standards:standards",
    "roster": "sis_id",
    "api_responses": "response_id:long kind subject http_status:long fetched_at:time body",
}

DUMP_COLUMNS = {
    "user_dim": "id:bigint local_id:bigint name:varchar created_at:timestamp "
    "sortable_name:varchar global_id:varchar workflow_state:enum",
    "pseudonym_dim": "id:bigint local_id:bigint user_id:bigint last_request_at:timestamp "
    "last_login_at:timestamp current_login_at:timestamp login_count:int single_sign_on:boolean "
    "sis_user_id:varchar unique_name:varchar",
    "role_dim": "id:bigint local_id:bigint name:varchar",
    "enrollment_term_dim": "id:bigint local_id:bigint name:varchar date_start:datetime "
    "date_end:datetime sis_source_id:varchar",
    "course_dim": "id:bigint local_id:bigint root_account_id:bigint account_id:bigint "
    "enrollment_term_id:bigint name:varchar code:varchar created_at:timestamp "
    "publicly_visible:boolean seat_limit:int credit_hours:real syllabus_body:text "
    "sis_source_id:varchar",
    "course_section_dim": "id:bigint local_id:bigint name:varchar course_id:bigint "
    "enrollment_term_id:bigint sis_source_id:varchar",
    "enrollment_dim": "id:bigint local_id:bigint course_section_id:bigint role_id:bigint type:enum "
    "workflow_state:enum self_enrolled:boolean course_id:bigint user_id:bigint "
    "last_activity_at:timestamp",
    "requests": "id:guid ts:timestamp timestamp_day:varchar user_id:bigint course_id:bigint "
    "session_id:varchar url:text controller:varchar http_method:varchar http_status:int "
    "user_agent:text remote_ip:varchar",
}

NAMES = [
    "Lee, Ann",
    "lee, ann",
    " Lee, Ann",
    'Ro"e',
    '"Q"',
    "a\tb",
    "a\\",
    "",
    "NA",
    "Ａ",
    "𠃃",
]
SIS_IDS = ["U1", "u1", " U1 ", "007", "7", "9", "10", " ", "", "É", "é", 'a,"b', "a\nb"]
SIS_IDS += ["#1", "x.y", *(f"U{number}" for number in range(2, 40))]
TOOLS = ["pages", "Pages", "quizzes", "discussions", "", "𠃃", "Ａ"]
URLS = [
    "/c/1/2/x3?q=/4",
    "/c/1#f?x",
    "12/",
    "/c/٣",
    "/c/5\n",
    "",
    "?",
    "NA",
    '"/a\tb"',
    "//7",
]
FIELDS_BY_TYPE = {
    "int": [
        "030",
        "30",
        "+30",
        "-0",
        "9223372036854775807",
        "9223372036854775808",
        " 1",
        "1.0",
    ],
    "boolean": ["true", "True", "FALSE", "false", "true", "false", "t", "1"],
    "timestamp": [
        "2022-03-13 02:30:00",
        "2022-03-13 02:30:00.000",
        "1500-01-01 00:00:00.5",
        "2022-09-01 10:00:00.123456",
        "2022-09-01 10:00:00.1234567",
        "2022-02-30 00:00:00",
        "2022-09-01 24:00:00",
        "2022-09-01",
    ],
}
NON_OBJECT_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"id": 1, "avatar_url": "x',
    '[{"id": 1}]',
    "null",
]


def get_arrow_schema(table: str) -> pa.Schema:
    columns = (column.partition(":") for column in TABLE_SCHEMAS[table].split())
    return pa.schema({name: _TYPES[type_name] for name, _, type_name in columns})


def make_catalog_document(tables: dict[str, str] = DUMP_COLUMNS) -> dict:
    return {
        table: {
            "columns": [
                dict(zip(("name", "type"), c.split(":"))) for c in columns.split()
            ]
        }
        for table, columns in tables.items()
    }


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    default_catalog = {
        "schema_version": 1,
        "schema_json": json.dumps(make_catalog_document()),
    }
    tables.setdefault("schema_catalog", [default_catalog])
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            tables.get(table, []), get_arrow_schema(table)
        )
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


class EdgeCaseTables:
    """Seeded random data generator for all tables."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        snapshots = self.snapshots()
        return write_tables(
            data_dir,
            requests=self.requests(),
            dump_lines=self.dump_lines(snapshots),
            schema_catalog=self.schema_catalog(),
            accounts=self.accounts(),
            courses=self.courses(),
            roster=[{"sis_id": self.pick(SIS_IDS)} for _ in range(120)],
            api_responses=self.api_responses(),
            request_lines=self.request_lines(),
            request_archive=self.request_archive(),
            **snapshots,
        )

    def pick(self, values, null_rate: float = 0.07):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def skewed_id(self, max_id: int):
        """Return a nullable id up to ``max_id``, skewed so that about a third are 1."""
        return 1 if self.random.random() < 1 / 3 else self.pick(range(2, max_id + 1))

    def time(self, null_rate: float = 0.07):
        """Return a nullable timestamp on or near a time boundary used by the jobs."""
        choice = self.random.choice
        day = datetime(2022, 10, 3) + timedelta(
            days=choice([0, 0, 1, 2, 6, 7, 13, 28, 35, 42])
        )
        if self.random.random() < 0.05:
            day = choice([datetime(1970, 1, 1), datetime(2022, 3, 13, 2)])
        minutes = choice([-30, -1, 0, 0, 10, 30, 60, 90])
        seconds = choice([0, 0, 0, 30, 60])
        offset = timedelta(
            minutes=minutes, seconds=seconds, microseconds=choice([0, 0, -1, 1])
        )
        return self.pick([day + offset], null_rate)

    def request(self, ts) -> dict:
        day = ts and f"{ts:%Y-%m-%d}"
        malformed_days = [
            "2022-02-30",
            "2022-10-3",
            "",
            "NA",
            " 2022-10-03",
            "2022-10-03\n",
            "a/b",
        ]
        base_dump_seq = (
            min(4, max(1, (ts - datetime(2022, 9, 29)).days // 5 + 1)) if ts else 1
        )
        return {
            "id": self.pick([f"r{number}" for number in range(900)]),
            "ts": ts,
            "timestamp_day": self.pick([day] * 60 + malformed_days),
            "user_id": self.skewed_id(14),
            "course_id": self.skewed_id(9),
            "session_id": self.pick(["s", "S", "", "t", "u", "v", "w", "x"]),
            "url": self.pick(URLS),
            "controller": self.pick(TOOLS, 0.2),
            "http_method": self.pick(["GET", "get", "POST", "PUT"]),
            "http_status": self.pick([200, 200, 399, 400, 499, 500, 599, 600]),
            "user_agent": self.pick(["a", ""], 0.3),
            "remote_ip": self.pick(["a", ""], 0.3),
            "dump_seq": self.random.choice(
                [base_dump_seq] * 5 + [base_dump_seq + 1, 7]
            ),
        }

    def requests(self) -> list[dict]:
        rows = [self.request(self.time()) for _ in range(900)]
        for start in (datetime(2022, 10, 3, 23, 59), datetime(2022, 10, 10, 8, 9)):
            for _ in range(90):
                ts = start + timedelta(seconds=self.random.randrange(0, 121, 10))
                rows.append(self.request(ts) | {"user_id": 2})
        for row in self.random.choices(rows, k=400):
            swapped = {"user_agent": row["remote_ip"], "remote_ip": row["user_agent"]}
            overrides = self.random.choice([{}, {}, swapped, {"url": self.pick(URLS)}])
            rows.append(
                row
                | overrides
                | {"dump_seq": row["dump_seq"] + self.random.randrange(2)}
            )
        return rows

    def snapshots(self) -> dict[str, list[dict]]:
        pick = self.pick
        terms = ["2022.Fall", "2022.Fall", "2022.FALL", "2021.Fall", None]
        states = ["active"] * 6 + ["Active", "completed", "deleted"]
        types = ["StudentEnrollment"] * 8 + ["TeacherEnrollment", "TaEnrollment"]
        logins = ["a", "A", " a", "É", "é", "", "U1"] + [
            f"login{n}" for n in range(150)
        ]
        return {
            "user_dim": [
                {
                    "id": n,
                    "local_id": n,
                    "name": pick(NAMES),
                    "sortable_name": pick(NAMES),
                }
                | {"workflow_state": ["registered", "deleted", "Deleted"][n % 3]}
                for n in range(1, 38)
            ],
            "pseudonym_dim": [
                {
                    "id": n,
                    "user_id": pick(range(1, 41)),
                    "sis_user_id": pick(SIS_IDS),
                    "unique_name": pick(logins),
                    "last_request_at": self.time(0.3),
                    "last_login_at": self.time(0.3),
                    "current_login_at": self.time(0.3),
                }
                for n in range(1, 70)
            ],
            "enrollment_term_dim": [
                {
                    "id": n,
                    "sis_source_id": t,
                    "date_start": self.time(),
                    "date_end": self.time(0.3),
                }
                for n, t in enumerate(terms, 1)
            ],
            "course_section_dim": [
                {
                    "id": n,
                    "course_id": pick(range(1, 12)),
                    "enrollment_term_id": (
                        pick([1, 1, 1, 2, 2, 3, 4, 5, 99]) if n > 1 else 1
                    ),
                    "sis_source_id": pick(NAMES),
                }
                for n in range(1, 15)
            ],
            "enrollment_dim": [
                {
                    "id": n,
                    "course_section_id": self.skewed_id(16),
                    "type": pick(types),
                    "workflow_state": pick(states),
                    "course_id": self.skewed_id(14),
                    "user_id": self.skewed_id(42),
                    "last_activity_at": self.time(0.3),
                }
                for n in range(1, 400)
            ],
        }

    def field(self, value, declared_type: str) -> str:
        if self.random.random() < 0.04 or (
            value is None and declared_type in ("int", "boolean")
        ):
            value = self.pick(
                FIELDS_BY_TYPE.get(declared_type, ["1", "01", "active", *NAMES]), 0.5
            )
        text = (
            self.random.choice([r"\N", "", "null", "#N/A N/A"])
            if value is None
            else str(value)
        )
        if "\t" in text or text.startswith('"') or self.random.random() < 0.05:
            return '"' + text.replace('"', '""') + '"'
        return text

    def line(self, table: str, row: dict) -> str | None:
        columns = (column.split(":") for column in DUMP_COLUMNS[table].split())
        fields = [
            self.field(row.get(name), declared_type) for name, declared_type in columns
        ]
        # A line can't contain a line feed, but it can contain a carriage return, even at the end.
        line = "\t".join(fields).replace("\nb", "\r")
        malformed = [
            "",
            None,
            "\t".join(fields[:2]),
            line + "\t",
            '"' + line,
            '"a"b\t' + line,
        ]
        return self.random.choice(malformed) if self.random.random() < 0.08 else line

    def dump_lines(self, snapshots: dict[str, list[dict]]) -> list[dict]:
        dim_rows = [{"id": n, "name": self.pick(NAMES)} for n in range(40)]
        lines_by_dump = {
            ("User_Dim", 8): ["1\t2", ""],
            ("", 8): ["1"],
            ("enrollment_term_dim", 11): [None],
            ("enrollment_dim", 9): ['"only bad'],
            ("pseudonym_dim", 11): ['"only bad'],
        }
        for table, rows in (
            snapshots | {"role_dim": dim_rows, "course_dim": dim_rows}
        ).items():
            for dump_seq in (7, 8, 10):
                sampled_rows = self.random.choices(rows, k=max(2 * len(rows), 30))
                lines_by_dump[table, dump_seq] = [
                    self.line(table, row) for row in sampled_rows
                ]
        return [
            {
                "file_name": f"{table}-{dump_seq}-{index % 2}.tsv",
                "line_no": index // 2 + 1,
                "table_name": table,
                "dump_seq": dump_seq,
                "raw_line": line,
            }
            for (table, dump_seq), lines in lines_by_dump.items()
            for index, line in enumerate(lines)
        ]

    def request_lines(self) -> list[dict]:
        rows = [
            row | {"user_id": self.pick([1, 1, 2, "01", "x7"])}
            for row in self.requests()
        ]
        return [
            {
                "file_name": f"requests {row['dump_seq']}+{index % 2}%.tsv",
                "line_no": index + 1,
                "table_name": "requests",
                "dump_seq": row["dump_seq"],
                "raw_line": (self.line("requests", row) or "").replace("\n", ""),
            }
            for index, row in enumerate(rows + rows[::4])
            if row["dump_seq"] < 4
        ]

    def request_archive(self) -> list[dict]:
        return [
            {"user_id": 1, "course_id": n, "timestamp_day": day, "requests": n % 3}
            for n in range(1, 12)
            for day in ("2022-10-03", "2022-10-04", "2022-02-30", "a/b", "")
        ]

    def schema_catalog(self) -> list[dict]:
        columns = [
            {"name": "name"},
            {"type": "int"},
            None,
            {"name": "id", "type": "INT"},
            3,
        ]
        malformed = {
            "user_dim": {"columns": [*columns, {"name": "id", "type": "text"}]},
            "note": "hi",
        }
        extra = {
            "bare": {},
            "none": {"columns": []},
            "odd": {"columns": [{"name": "x"}]},
        }
        documents = [
            make_catalog_document(),
            malformed,
            [malformed],
            malformed,
            make_catalog_document() | extra,
        ]
        texts = ['{"cut": ', *map(json.dumps, documents)]
        return [
            {"schema_version": 3 * n, "schema_json": text}
            for n, text in enumerate(texts)
        ]

    def standards(self) -> list | None:
        def make_grade():
            return self.pick(
                [{"name": self.pick("Aa"), "cutoff": self.pick([0.0, -0.0, 0.9])}]
            )

        def make_standard():
            scheme = self.pick(
                [[make_grade() for _ in range(self.random.randrange(4))]]
            )
            entry = {
                "id": self.pick(range(20)),
                "title": self.pick(NAMES),
                "scheme": scheme,
            }
            return self.pick([entry])

        return self.pick(
            [[make_standard() for _ in range(self.random.choice([0, 0, 0, 1, 3]))]]
        )

    def accounts(self) -> list[dict]:
        tree = {1: None, 126: 1, 2: 126, 3: 126, 4: 2, 5: None, 6: 999, 7: 6}
        cycles = {8: 8, 9: 10, 10: 11, 11: 9, 12: 9, 13: 12}
        chain = {n: n + 1 for n in range(90, 126)}
        return [
            {
                "id": n,
                "parent_account_id": parent,
                "grading_standards": self.standards(),
            }
            for n, parent in (tree | cycles | chain).items()
        ]

    def courses(self) -> list[dict]:
        terms = ["2021.Fall", "2021.Fall", "2021.Fall ", "2022.Fall", None]
        return [
            {
                "id": n,
                "account_id": self.pick([1, 1, 1, 2, 2, 3, 4, 7, 8, 13, 90, 999]),
                "name": self.pick(NAMES),
                "term": self.pick([{"sis_term_id": self.pick(terms)}]),
                "grading_standards": self.standards(),
            }
            for n in [*range(1, 9), *range(20, 120)]
        ]

    def body(self, kind: str, subject: str) -> str | None:
        if self.random.random() < 0.1:
            return self.random.choice(
                [*NON_OBJECT_BODIES, '{"id": 1} and more', "{'id': 1}"]
            )
        if kind == "profile":
            urls = ["/dotted_pic.png", "a/avatar-50.png?x", "a.beta.b"] * 2 + [
                "xbetax",
                ".BETA.",
            ]
            user_id = self.pick([SIS_IDS.index(subject) // 2])
            return json.dumps(
                {"x": {"id": 0}, "id": user_id, "avatar_url": self.pick(urls)}, indent=1
            )
        if kind == "upload":
            payloads = [
                {"id": 2**53 + 1},
                {"id": None},
                {"id": "007"},
                {"ID": 1},
                {"e": {"id": 1}},
            ]
            return json.dumps(self.random.choice(payloads))
        names = [f"{sis_id}.jpg" for sis_id in SIS_IDS[2 * int(subject) :][:3]]
        avatars = [
            {"display_name": self.pick(names), "token": self.pick("tuv", 0.2)}
            for _ in names
        ]
        return json.dumps(
            self.random.choice([avatars, [1, None, *avatars, {}], avatars[0]])
        )

    def api_responses(self) -> list[dict]:
        extensions = [".jpg"] * 6 + [
            ".JPG",
            ".jpeg",
            ".png",
            ".gif",
            ".jpe",
            ".bmp",
            "",
            ".",
        ]
        rows = []
        for response_id in self.random.sample(range(700), 700):
            kind = self.random.choice(
                ["profile", "photo", "photo", "upload", "avatars"]
            )
            subject = self.random.choice(SIS_IDS)
            if kind == "photo":
                subject += self.random.choice(extensions)
            elif kind == "avatars":
                subject = str(SIS_IDS.index(subject) // 2)
            delay = timedelta(
                minutes=self.random.randrange(0, 31, 5), microseconds=response_id % 2
            )
            rows.append(
                {
                    "response_id": response_id,
                    "kind": kind,
                    "subject": subject,
                    "http_status": self.pick([200] * 9 + [304, 400]),
                    "fetched_at": datetime(2022, 11, 9, 23, 45) + delay,
                    "body": None if kind == "photo" else self.body(kind, subject),
                }
            )
        return rows
