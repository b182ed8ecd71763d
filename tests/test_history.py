import pytest

from repopulse import queries as Q
from repopulse.plans.sql import reference_sql
from tests.oracle import assert_same

QUERIES = [
    "latest_repo_snapshot",
    "latest_issue_snapshot",
    "star_growth",
    "repo_history_scd2",
    "renamed_repos",
    "reopened_issues",
    "issue_state_transitions",
    "issue_title_edits",
    "shared_commits",
    "late_commits",
    "ingest_lag_by_run",
    "run_yield",
    "issue_first_state_change",
    "issue_reopen_rate_by_repo",
    "restore_raw_tables",
    "audited_issue_load",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_history_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, folder), folder, reference_sql(name))
