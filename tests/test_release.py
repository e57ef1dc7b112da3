"""Released profiles against the rounds carried out member by member, and what the text files hold."""

from collections import Counter

import pytest

from marquee.plans import release

CONTROL = "".join(map(chr, range(33)))


def plain_release(members, k):
    """Shown profile by user id."""
    left = {}
    for r in members:
        gender, occupation, zip_code = ((x or "").strip(CONTROL) for x in (r.gender, r.occupation, r.zip))
        digits = zip_code[:5] if len(zip_code) >= 5 and all(c in "0123456789" for c in zip_code[:5]) else None
        left[r.user_id] = (gender.upper() or None, r.age, occupation or None, digits)
    shown = {}
    for cut in (
        lambda g, a, o, z: (g, a, o, z),
        lambda g, a, o, z: (g, a, o, z and z[:3]),
        lambda g, a, o, z: (g, a, o, None),
        lambda g, a, o, z: (g, a, None, None),
        lambda g, a, o, z: (g, None, None, None),
        lambda g, a, o, z: (None, None, None, None),
    ):
        counts = Counter(cut(*p) for p in left.values())
        out = {u: cut(*p) for u, p in left.items() if counts[cut(*p)] >= k}
        shown |= out
        left = {u: p for u, p in left.items() if u not in out}
    return shown


@pytest.mark.parametrize("folder, k", [("sf0.01", 5), ("odd", 2)])
def test_release(spark, data_root, tmp_path, folder, k):
    tables, out = f"{data_root}/{folder}", tmp_path / "out"
    want = plain_release(spark.read.parquet(f"{tables}/members.parquet").collect(), k)
    rated = [r for r in spark.read.parquet(f"{tables}/film_ratings.parquet").collect() if r.user_id in want]
    counts = Counter(r.user_id for r in rated)
    rows = release.publish_anonymous_ratings_job(spark, tables, k, str(out)).collect()
    assert Counter(tuple(r)[1:] for r in rows) == Counter((*p, counts[u]) for u, p in want.items())
    assert sorted(r.user_no for r in rows) == list(range(1, len(want) + 1))
    assert min(Counter(tuple(r)[1:5] for r in rows).values()) >= k

    lines = [r.value.split("::") for r in spark.read.text(str(out / "ratings")).collect()]
    assert Counter((int(m), float(s)) for _, m, s, _ in lines) == Counter((r.movie_id, r.rating) for r in rated)
    assert Counter(int(u) for u, *_ in lines) == {r.user_no: r.n_ratings for r in rows if r.n_ratings}
    for table, width in (("users", 5), ("films", 3)):
        assert {len(r.value.split("::")) for r in spark.read.text(str(out / table)).collect()} == {width}
