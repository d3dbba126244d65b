"""Estimated statistics against their exact versions, and the safety-board packet's index."""

from pyspark.sql import functions as F

from cohortlens.jobs import diary as dj
from cohortlens.jobs import packet as pk
from cohortlens.jobs import visits as vj


def test_subject_estimates_within_five_percent(spark, small_dir):
    exact = {(r.week_bin, r.trt_grp): r.n for r in dj.subjects_by_bin(spark, small_dir).collect()}
    approx = {(r.week_bin, r.trt_grp): r.n for r in dj.subjects_by_bin_estimate(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_quantile_estimates_within_one_percent_of_rank(spark, small_dir):
    exact = {(r.project, r.week_bin, r.name, r.trt_grp): r.value for r in vj.co_summary(spark, small_dir).collect()}
    approx = {(r.project, r.week_bin, r.name, r.trt_grp): r.value
              for r in vj.co_summary_estimate(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        if k[2].endswith("_mean"):
            assert (v is None and approx[k] is None) or abs(approx[k] - v) < 1e-9
    # Medians: the estimate must be a value of the cell whose rank is within 1% of n of the middle.
    from cohortlens.jobs.common import arms, codebook, records
    from cohortlens.plans import records as rp
    from cohortlens.plans.visits import with_arm

    vm = with_arm(rp.visit_measures(records(spark, small_dir), codebook(spark, small_dir)), arms(spark, small_dir))
    cells = (
        vm.where(F.col("trt_grp").isNotNull() & F.col("week_bin").isNotNull() & F.col("co").isNotNull())
        .groupBy("project", "week_bin", "trt_grp").agg(F.sort_array(F.collect_list("co")).alias("vals"))
    )
    for r in cells.collect():
        vals = r.vals
        est = approx[(r.project, r.week_bin, "co_median", r.trt_grp)]
        n = len(vals)
        lo = sum(1 for x in vals if x < est)
        hi = sum(1 for x in vals if x <= est)
        target = 0.5 * (n - 1)
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (r.project, r.week_bin, r.trt_grp)


def test_packet_index_matches_written_tables(spark, small_dir):
    index = {r.report: (r.rows, r.path) for r in pk.safety_board_packet(spark, small_dir).collect()}
    for name in ("enrollment", "diary_daily", "diary_weekly", "product_use_report", "safety_measure_report",
                 "ae_incidence", "demographics_tables", "ecig_threshold_counts"):
        rows, path = index[name]
        assert spark.read.parquet(path).count() == rows
    assert index["product_use_report"][0] == dj.cigarette_use_report(spark, small_dir).count()
