"""Tests for the report, dimension and account audits, using hand-computed synthetic cases."""

from datetime import datetime

from studytrail.functions.times import EPOCH
from studytrail.plans.accounts import standards, tree
from studytrail.plans.activity import diagnostics
from studytrail.plans.avatars import coverage
from studytrail.plans.dimensions import changes, identities, integrity, quality
from studytrail.plans.stages import tables
from tests.comparison import assert_same_rows
from tests.small_rows import (
    MONDAY,
    TERMS,
    ONE_MICROSECOND,
    make_timestamp,
    enrollment,
    login,
    request,
    make_response,
)


def make_grading_standard(standard_id, *grades):
    scheme = [grade and {"name": grade[0], "cutoff": grade[1]} for grade in grades]
    return {"id": standard_id, "title": f"S{standard_id}", "scheme": scheme}


def make_raw_lines(table, *lines):
    metadata = {"file_name": "f", "table_name": table, "dump_seq": 7}
    return [
        metadata | {"line_no": n, "raw_line": line} for n, line in enumerate(lines, 1)
    ]


# 2 and 3 inherit a standard from root 1; 4 has an unknown parent; 7 descends from the cycle 5, 6.
PARENTS = {2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 5}
ACCOUNTS = [
    {
        "id": 1,
        "grading_standards": [make_grading_standard(9), make_grading_standard(8)],
    },
    *({"id": n, "parent_account_id": parent_id} for n, parent_id in PARENTS.items()),
]


def test_account_paths_end_at_root_missing_parent_or_cycle(answer):
    assert_same_rows(
        answer(tree.account_tree_paths, accounts=ACCOUNTS),
        [
            (1, "rooted", 1, 0, [1], 2),
            (2, "rooted", 1, 1, [1, 2], 1),
            (3, "rooted", 1, 2, [1, 2, 3], 0),
            (4, "orphaned", 4, 0, [4], 0),
            (5, "cyclic", 6, 1, [6, 5], 2),
            (6, "cyclic", 5, 1, [5, 6], 2),
            (7, "cyclic", 6, 2, [6, 5, 7], 0),
        ],
    )


def test_effective_standard_is_first_at_nearest_level_and_none_for_cycle(answer):
    courses = [
        {"id": n, "account_id": account_id}
        for n, account_id in {1: 3, 2: 7, 3: None}.items()
    ]
    courses.append(
        {
            "id": 4,
            "account_id": 1,
            "grading_standards": [make_grading_standard(5), make_grading_standard(2)],
        }
    )
    assert_same_rows(
        answer(
            standards.effective_grading_standard, accounts=ACCOUNTS, courses=courses
        ),
        [
            (1, "account", 1, 3, 9, "S9"),
            (2, "none", None, None, None, None),
            (3, "none", None, None, None, None),
            (4, "course", None, 0, 5, "S5"),
        ],
    )


def test_adoption_counts_distinct_students_and_keeps_null_term(answer):
    courses = [
        {"id": 1, "grading_standards": [make_grading_standard(1)]},
        {"id": 2, "grading_standards": []},
    ]
    enrollments = [
        enrollment(1, 1),
        enrollment(1, 2),
        enrollment(2, 2),
        enrollment(3, 1, "Teacher"),
    ]
    adoption = answer(
        standards.grading_standard_adoption, courses=courses, enrollment_dim=enrollments
    )
    assert_same_rows(adoption, [(None, None, 2, 1, 0.5, 2, 1)])
    course_standards = answer(tables.course_standards, courses=courses).select(
        "course_id", "standard_id"
    )
    assert_same_rows(course_standards, [(1, 1), (2, None)])


def test_schemes_are_compared_as_sets_but_validated_in_order(answer):
    grade_a, grade_f = ("A", 0.9), ("F", 0.0)
    course_standards = [
        make_grading_standard(3, grade_a, grade_f),
        make_grading_standard(2, grade_f, None, grade_a, grade_a),
        make_grading_standard(1, ("a", 1.5)),
    ]
    courses = [
        {"id": 1, "grading_standards": [*course_standards, make_grading_standard(4)]}
    ]
    variants = answer(standards.grading_scheme_variants, courses=courses)
    assert_same_rows(
        variants.drop("context_type", "context_id"),
        [(1, 3, 2, 2, 2), (2, 2, 2, 2, 2), (3, 1, 1, 1, 1), (4, 4, 0, 1, 4)],
    )
    defects = answer(standards.grading_scheme_defects, courses=courses)
    assert_same_rows(
        defects.select("standard_id", "defects"),
        [
            (2, ["repeated_grade", "not_falling"]),
            (1, ["above_one", "not_down_to_zero"]),
            (4, ["no_grades"]),
        ],
    )


def test_reports_name_collisions_and_reasons_for_missing_students(answer):
    names = {1: "Lee", 2: "Lee", 3: "lee", 4: "Lee", 5: None, 6: ""}
    input_tables = TERMS | {
        "user_dim": [
            {"id": user, "sortable_name": name} for user, name in names.items()
        ],
        "pseudonym_dim": list(map(login, (1, 2, 3, 5, 6, 7))),
        "enrollment_dim": [
            *map(enrollment, range(1, 8)),
            enrollment(1, last_activity_at=MONDAY),
        ],
    }
    assert_same_rows(
        answer(diagnostics.namesake_collisions, **input_tables),
        [(1, "Lee", 2, MONDAY, MONDAY, False), (2, "Lee", 2, EPOCH, MONDAY, True)],
    )
    assert_same_rows(
        answer(diagnostics.students_missing_from_report, **input_tables),
        [
            (4, "no_login", 1, None),
            (5, "no_name", 1, None),
            (7, "unknown_user", 1, None),
        ],
    )


def test_term_matching_is_case_sensitive(answer):
    courses = [{"id": n, "term": {"sis_term_id": "2022.Fall"}} for n in (1, 2)]
    enrollments = [enrollment(user, course_section_id=2) for user in (1, 1, None)]
    input_tables = TERMS | {"courses": courses, "enrollment_dim": enrollments}
    mismatches = answer(diagnostics.section_term_mismatches, **input_tables)
    assert_same_rows(mismatches, [(2, 2, "2022.FALL", "2022.Fall", 1)])
    section_terms = answer(tables.section_terms, **TERMS).select(
        "id_section", "sis_source_id_term"
    )
    assert_same_rows(section_terms, [(1, "2022.Fall"), (2, "2022.FALL")])


def test_last_activity_reconciliation_has_inclusive_one_hour_tolerance(answer):
    cases = [
        (MONDAY, make_timestamp(hours=1), "agrees"),
        (MONDAY, make_timestamp(hours=-1), "agrees"),
        (MONDAY, make_timestamp(hours=1) + ONE_MICROSECOND, "record_behind"),
        (MONDAY, make_timestamp(hours=-1) - ONE_MICROSECOND, "record_ahead"),
        (MONDAY, None, "record_only"),
        (None, MONDAY, "log_only"),
        (None, None, "no_activity"),
    ]
    enrollments = [
        enrollment(user, last_activity_at=case[0]) for user, case in enumerate(cases)
    ]
    requests = [request(case[1], user) for user, case in enumerate(cases)]
    result = answer(
        diagnostics.last_activity_reconciliation,
        enrollment_dim=enrollments,
        requests=requests,
    )
    assert_same_rows(result.select("recorded_at", "logged_at", "status"), cases)


def test_orphan_audit_counts_rows_and_distinct_ids(answer):
    requests = [request(user=user) for user in (1, 2, 2, 3, None)]
    audit = answer(
        integrity.dimension_orphan_audit, requests=requests, user_dim=[{"id": 1}]
    ).collect()
    expected = [("requests.user_id", 5, 1, 3, 2), ("requests.course_id", 5, 0, 5, 1)]
    assert_same_rows([row for row in audit if any(row[1:])], expected)
    assert len(audit) == 9


def test_labels_each_enrollment_anomaly(answer):
    end_dates = {1: datetime(2022, 11, 14), 2: datetime(2022, 11, 14) - ONE_MICROSECOND}
    terms = {
        "enrollment_term_dim": [
            {"id": n, "date_end": end} for n, end in end_dates.items()
        ]
    }
    enrollments = [
        enrollment(1, id=9),
        enrollment(1, id=10),
        enrollment(1, id=11, course_section_id=2),
    ]
    result = answer(
        integrity.census_enrollment_anomalies,
        enrollment_dim=enrollments,
        **TERMS | terms,
    )
    expected = [(10, ["repeated"]), (11, ["term_ended", "other_course"])]
    assert_same_rows(result.select("enrollment_id", "anomalies"), expected)


def test_identities_cluster_transitively_on_identifiers_of_same_type(answer):
    logins = [
        login(10, "7", "Ann"),
        login(9, None, " ann"),
        login(11, "7 "),
        login(1, "07", "É"),
    ]
    logins += [login(2, "ann", "é"), login(3, " ", ""), login(4, " ", "")]
    clusters = answer(identities.duplicate_identity_clusters, pseudonym_dim=logins)
    singletons = [(user, user, 1) for user in (1, 2, 3, 4)]
    assert_same_rows(clusters, [(9, 9, 3), (10, 9, 3), (11, 9, 3), *singletons])


def test_dump_profile_uses_typed_values_and_line_counts_reconcile(answer):
    full_line = "1\t\t\t\t\t\t030\tTrue\t\té𠃃"
    lines = make_raw_lines(
        "pseudonym_dim", full_line, "01\t\t\t\t\t\t30\ttrue", "NA", "", '"broken'
    )
    profile = answer(quality.dump_column_profile, dump_lines=lines).filter("n_null < 3")
    assert_same_rows(
        profile.drop("table_name", "dump_seq", "n_rows"),
        [
            (1, "id", 1, 2, 2),
            (7, "login_count", 1, 1, None),
            (8, "single_sign_on", 1, 1, None),
            (10, "unique_name", 2, 1, 2),
        ],
    )
    line_counts = answer(quality.dump_file_accounting, dump_lines=lines)
    assert_same_rows(line_counts, [("pseudonym_dim", 7, "f", 5, 3, 2, 1, 1)])


def test_snapshot_changes_use_last_line_per_id(answer):
    snapshot_rows = [{"id": n, "local_id": 5} for n in (1, 2, 3)]
    lines = make_raw_lines(
        "enrollment_dim", "1\t6", "1\t5", "2\t\t\t\t\tdone", '"3', "4", "\t5"
    )
    assert_same_rows(
        answer(
            changes.enrollment_snapshot_changes,
            enrollment_dim=snapshot_rows,
            dump_lines=lines,
        ),
        [
            ("2", "update", ["local_id", "workflow_state"], None, "done"),
            ("3", "delete", [], None, None),
            ("4", "insert", [], None, None),
        ],
    )


def test_avatar_coverage_needs_one_custom_avatar_and_uses_latest_response(answer):
    custom = '{"id": 1, "avatar_url": "me.png"}'
    placeholder = '{"id": 2, "avatar_url": "a.beta.b"}'
    responses = [
        make_response("profile", name, body)
        for name, body in zip("abcd", [custom, placeholder] * 2)
    ]
    responses.append(make_response("profile", "c", custom, 500))
    responses.append(make_response("avatars", "1", '[{}, {"token": "t"}]'))
    input_tables = TERMS | {
        "api_responses": responses,
        "pseudonym_dim": list(map(login, (1, 1, 2, 3, 9), "abcde")),
        "enrollment_dim": list(map(enrollment, (1, 2, 3, 4))),
        "roster": [
            {"sis_id": name} for name in ("a", "b", "c", "D", "e", "e", "", None)
        ],
    }
    assert_same_rows(
        answer(coverage.avatar_coverage_by_course, **input_tables),
        [(1, 4, 1, 1, 2, 0.25)],
    )
    assert_same_rows(
        answer(coverage.photo_roster_gaps, **input_tables),
        [("d", "not_on_roster", 0), ("D", "unknown_id", 1), ("e", "not_enrolled", 2)],
    )
    profiles = answer(tables.roster_profiles, **input_tables).filter("has_profile")
    assert_same_rows(
        profiles.select("sis_id", "needs_avatar"), [("a", False), ("b", True)]
    )
    options = answer(tables.avatar_options, **input_tables).select(
        "user_id", "pos", "token"
    )
    assert_same_rows(options, [("1", 0, None), ("1", 1, "t")])


def test_photo_near_matches_rank_by_extension_then_name(answer):
    names = ["U1.gif", "u1.JPEG", "U1.jpeg", "U1.bmp", "U2.jpg", "U2.png", "u1.jpg"]
    photos = [
        *(make_response("photo", name) for name in names),
        make_response("photo", "u1.jpg", None, 400),
    ]
    roster = [{"sis_id": name} for name in (" U1", "U2", "U3")]
    matches = answer(coverage.photo_near_matches, api_responses=photos, roster=roster)
    assert_same_rows(matches, [(" U1", "U1.jpeg", "image/jpeg", 3)])


def test_failed_call_is_unresolved_until_retry_gets_definitive_response(answer):
    statuses = [("a", None), ("a", 404), ("b", 200), ("b", 429), ("c", 500), ("c", 503)]
    responses = [
        make_response("photo", subject, None, status) for subject, status in statuses
    ]
    result = answer(coverage.api_call_reliability, api_responses=responses)
    assert_same_rows(result, [(MONDAY.date(), "photo", 6, 1, 1, 2, 2)])
