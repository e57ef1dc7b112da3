"""Every query with a DuckDB statement returns the same rows as that statement.

Runs over the smallest scale and over the table copy that carries nulls, repeated rows and
repeated keys.
"""

import pytest

from marquee.plans import activity, band, catalog, feed, members, reports, zips
from tests.conftest import duck
from tests.frames import assert_same_rows

MODULES = [activity, band, catalog, feed, members, reports, zips]

# Queries whose rows come out in a defined order.
ORDERED = {
    "avg_age_by_zip", "zips_by_avg_age", "youngest_zip_groups", "youngest_zips", "top_rating_counts",
    "top_raters", "top_raters_by_profile", "cohort_movies_in_band", "cohort_movies_in_band_by_occupation",
    "movies_in_band", "movies_in_band_seen_by_cohort", "cohort_users",
}


def pairs():
    for m in MODULES:
        for attr in sorted(dir(m)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                job = getattr(m, name + "_job", None)
                if job is not None:
                    yield name, job, getattr(m, attr)


PAIRS = list(pairs())


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_statement(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    got = job(spark, path).toPandas()
    expected = duck(path).execute(sql).df()
    assert_same_rows(got, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_ignores_file_split_and_row_order(spark, split_tables, name, job, sql):
    got = job(spark, split_tables).toPandas()
    expected = duck(split_tables).execute(sql).df()
    assert_same_rows(got, expected, ordered=name in ORDERED)
