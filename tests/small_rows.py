"""Factories for individual synthetic rows, used in tests with hand-computed expected results."""

from datetime import date, datetime, timedelta
from itertools import count

MONDAY = datetime(2022, 10, 3)
ONE_MICROSECOND = timedelta(microseconds=1)

# Section 1 is in the current term; section 2 is in a term whose SIS ID differs only by case.
TERMS = {
    "enrollment_term_dim": [
        {"id": 1, "sis_source_id": "2022.Fall"},
        {"id": 2, "sis_source_id": "2022.FALL"},
    ],
    "course_section_dim": [
        {"id": n, "course_id": n, "enrollment_term_id": n} for n in (1, 2)
    ],
}

_id_counter = count(1)


def make_timestamp(days: int = 0, **more: float) -> datetime:
    return MONDAY + timedelta(days, **more)


def make_date(days: int) -> date:
    return make_timestamp(days).date()


def request(
    ts: datetime | None = MONDAY, user: int | None = 1, course: int | None = 1, **more
):
    """Build a request row, generating a unique ``id`` unless one is provided."""
    keys = {
        "user_id": user,
        "course_id": course,
        "timestamp_day": ts and f"{ts:%Y-%m-%d}",
    }
    return {"id": f"r{next(_id_counter)}", "ts": ts, "dump_seq": 1} | keys | more


def redeliver(row: dict, dump_seq: int = 2) -> dict:
    return row | {"dump_seq": dump_seq}


def enrollment(
    user: int | None, course: int | None = 1, kind: str = "Student", **more
) -> dict:
    foreign_keys = {"user_id": user, "course_id": course, "course_section_id": 1}
    attributes = {"type": f"{kind}Enrollment", "workflow_state": "active"}
    return {"id": next(_id_counter)} | foreign_keys | attributes | more


def login(user: int | None, sis_id: str | None = None, name: str | None = None) -> dict:
    return {
        "id": next(_id_counter),
        "user_id": user,
        "sis_user_id": sis_id,
        "unique_name": name,
    }


def make_response(
    kind: str, subject: str, body: str | None = None, status: int | None = 200
) -> dict:
    """Build a response row whose ``response_id`` orders it after all previously built responses."""
    ordering_fields = {"response_id": next(_id_counter), "fetched_at": MONDAY}
    return ordering_fields | {
        "kind": kind,
        "subject": subject,
        "http_status": status,
        "body": body,
    }
