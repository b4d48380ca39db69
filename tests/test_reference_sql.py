"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from playtrace.plans import queries
from playtrace.plans.reference_sql import reference_names, reference_sql

from .helpers import rows

TABLES = ("game_log", "motion_lookup", "segment_store")
ODD_CASES = [
    "parse_log", "validate_actors", "validate_actors_literal", "valid_events_literal", "team_intervals",
    "team_intervals_literal", "tag_team_scope", "grade_segments", "team_segments", "read_segments",
    "stage_counts", "stage_counts_literal", "reject_audit", "team_companion_components",
]


def duck_rows(tables_dir: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    result = con.execute(reference_sql(name))
    cols = [d[0] for d in result.description]
    from collections import Counter

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return cols, Counter(tuple(norm(x) for x in r) for r in result.fetchall())


def check(spark, tables_dir, name):
    df = getattr(queries, name)(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, name)
    assert df.columns == cols
    assert rows(df) == expected


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_small(spark, tables_small, name):
    check(spark, tables_small, name)
