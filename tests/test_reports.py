"""What a delivery changes in the men's rating band, on tables that a run has already updated."""

from pyspark.sql import functions as F

from marquee.plans import reports


def test_the_same_lines_again_change_nothing(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", tmp_path / "out"
    first = reports.band_changes_after_feed_job(spark, folder, out_dir=str(out))
    after = {r.movie_id: (r.avg_after, r.n_after) for r in first.where("change <> 'left'").collect()}
    assert after and spark.read.parquet(str(out / "malformed_rating_lines")).where("reason is not null").count() > 0

    updated = tmp_path / "updated"
    for table in ("members", "film_ratings"):
        spark.read.parquet(str(out / table)).write.parquet(str(updated / f"{table}.parquet"))
    for table in ("films", "member_lines", "rating_lines"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(str(updated / f"{table}.parquet"))
    again = reports.band_changes_after_feed_job(spark, str(updated), out_dir=str(tmp_path / "again"))
    rows = again.collect()
    assert {r.change for r in rows} == {"stayed"}
    assert {r.movie_id: (r.avg_after, r.n_after) for r in rows} == after
    assert all((r.avg_before, r.n_before) == (r.avg_after, r.n_after) for r in rows)
    for table in ("members", "film_ratings"):
        one, two = (spark.read.parquet(str(tmp_path / run / table)) for run in ("out", "again"))
        assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_subtotals_of_the_cube_add_up(spark, data_root):
    cube = reports.rating_cube_job(spark, f"{data_root}/sf0.001").where("genre is null")
    total = cube.where("gender is null and age is null").first()
    by_gender = cube.where("gender is not null and age is null").agg(F.sum("n_ratings"), F.sum("n_raters")).first()
    assert tuple(by_gender) == (total.n_ratings, total.n_raters)
