from rookery.operators.constraints import (
    ForeignKey,
    TableSpec,
    violated_rule_names,
    check_table,
    mark_orphans,
    get_violation_counts,
)
from tests.support.compare import assert_rows

MATCHES = TableSpec(
    "matches",
    {"id": "bigint", "host": "string", "hall": "bigint", "guest": "string"},
    "id",
    foreign_keys=[
        ForeignKey("host", "clubs", "club"),
        ForeignKey("hall", "halls", "number"),
        ForeignKey("guest", "clubs", "club"),
    ],
    nullable=["host", "hall", "guest"],
)


def test_foreign_keys_to_same_parent_report_orphans_separately_with_nulls_and_duplicates(
    frame, at_any_size
):
    rows = [
        (1, "rooks", 1, "pawns"),
        *[(2, "pawns", 2, "pawns")] * 2,
        (3, None, None, None),
        (4, "", 1, None),
    ]
    matches = frame(
        "id bigint, host string, hall bigint, guest string",
        [*rows, (5, "Rooks", 1, "rooks")],
    )
    parents = {
        "clubs": frame("club string", [("rooks",), (None,)]),
        "halls": frame("number bigint", [(1,)]),
    }
    expected = {"primary_key": 1, "host_parent": 4, "hall_parent": 2, "guest_parent": 3}
    violation_counts = get_violation_counts(check_table(matches, MATCHES, parents))
    assert violation_counts == {
        f"matches.{rule}": count for rule, count in expected.items()
    }

    flagged_df, rules = mark_orphans(matches, MATCHES, parents, ["id"])
    reasons = [
        (1, "guest_parent"),
        *[(2, "host_parent, hall_parent, guest_parent")] * 2,
        (3, ""),
    ]
    assert_rows(
        flagged_df.select("id", violated_rule_names(rules)),
        [*reasons, (4, "host_parent"), (5, "host_parent")],
    )
