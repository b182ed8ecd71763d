from repopulse import queries
from repopulse.plans import sql


def test_reference_sql_files_are_single_statements():
    for name in sql.available():
        text = sql.reference_sql(name).strip()
        assert text and ";" not in text.rstrip(";"), name
