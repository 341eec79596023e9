"""Tests for the profile photo jobs. All students, API responses and tokens are synthetic."""

import json

import pytest

from studytrail.plans.avatars.coverage import photo_folder_inventory
from tests.comparison import assert_same_rows
from tests.landed_files import write_json_lines

PLACEHOLDER_AVATAR_URL = "https://example.edu/avatar-50.png"


def make_profile_response(sis_id, avatar_url=PLACEHOLDER_AVATAR_URL):
    return "profile", sis_id, 200, {"id": f"user {sis_id}", "avatar_url": avatar_url}


def make_photo_response(name, status=200):
    return "photo", name, status, None


def write_responses(folder, *responses):
    rows = [
        {
            "response_id": response_id,
            "kind": kind,
            "subject": subject,
            "http_status": status,
            "fetched_at": "2022-11-09T10:00:00",
            "body": json.dumps(body),
        }
        for response_id, (kind, subject, status, body) in enumerate(responses)
    ]
    return write_json_lines(folder / "responses.jsonl", rows)


def write_roster(folder, *sis_ids):
    (folder / "roster.csv").write_text(
        "note,sis_id\n" + "".join(f"x,{sis_id}\n" for sis_id in sis_ids)
    )
    return str(folder / "roster.csv")


def test_photo_inventory_lists_files_without_reading_images(spark, tmp_path):
    (tmp_path / "photos").mkdir()
    for name in ("P1.JPG", "P1.jpg.tmp", "p1.bmp", "P 2"):
        (tmp_path / "photos" / name).write_text("abc")
    # This sparse file uses no disk space but is too large for Spark to read as an image.
    with (tmp_path / "photos" / "vast.gif").open("wb") as sparse_file:
        sparse_file.truncate(2**32)
    inventory = photo_folder_inventory(
        spark, f"{tmp_path}/photos", write_roster(tmp_path, "P1")
    )
    assert_same_rows(
        inventory,
        [
            ("P1.JPG", 3, "P1", "jpg", "image/jpeg", True, True),
            ("P1.jpg.tmp", 3, "P1", "tmp", None, False, True),
            ("p1.bmp", 3, "p1", "bmp", "image/bmp", False, False),
            ("P 2", 3, "P 2", None, None, False, False),
            ("vast.gif", 2**32, "vast", "gif", "image/gif", True, False),
        ],
    )
