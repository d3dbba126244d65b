"""The safety board's packet: every report table of one data cut, written together."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT
from cohortlens.jobs.common import arms, calls, codebook, records
from cohortlens.plans import accrual as ap
from cohortlens.plans import adverse_events as ae
from cohortlens.plans import demographics as dm
from cohortlens.plans import diary as dp
from cohortlens.plans import enrollment as ep
from cohortlens.plans import records as rp
from cohortlens.plans import visits as vp
from cohortlens.sources import read_table
from cohortlens.sources.tables import fresh_path


def _save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def safety_board_packet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all safety-board tables of one data cut under one folder; return its index.

    The shared intermediate tables (enrollment, daily and weekly diary, visit measures, cleaned
    adverse events) are computed once, written, and every report reads the written copies, so
    no report recomputes another's input and a lost executor costs only the current stage. The
    index has one row per table: ``report``, ``rows`` and ``path``.
    """
    root = fresh_path(spark, "dsmb_packet")
    cfg = DEFAULT
    a = arms(spark, data_dir)
    cb = codebook(spark, data_dir)
    rec = records(spark, data_dir)

    enrl = _save(spark, ep.enrollment(rec, cfg), os.path.join(root, "enrollment"))
    daily = _save(spark, dp.daily_diary(calls(spark, data_dir), enrl, cfg), os.path.join(root, "diary_daily"))
    weekly = _save(spark, dp.weekly_diary(daily, a, cfg), os.path.join(root, "diary_weekly"))
    vm = _save(spark, rp.visit_measures(rec, cb, cfg), os.path.join(root, "visit_measures"))
    clean = _save(
        spark,
        ae.ae_clean(ae.ae_records(read_table(spark, data_dir, "adverse_events"), cb, cfg),
                    read_table(spark, data_dir, "terminology"), cfg),
        os.path.join(root, "ae_clean"),
    )
    dem = dm.demographic_population(dm.demographics(rec, a, cb, cfg), enrl)
    analysis = ae.ae_analysis_set(clean, a, cfg=cfg)

    reports = {
        "screening_eligibility": ep.screening_eligibility_wide(enrl, cfg),
        "screening_exclusions": ep.screening_exclusions_wide(enrl, cfg),
        "session_distribution": rp.session_distribution(rec, cfg),
        "demographics_tables": dm.demographic_tables(dem),
        "accrual_series": ap.accrual_series(enrl, read_table(spark, data_dir, "accrual_goals")),
        "product_use_report": dp.product_use_report(weekly, cfg),
        "diary_use_summary": dp.use_summary(weekly, ("nstudypods", "nnonstudypods"), cfg),
        "diary_subjects_by_arm": dp.subjects_by_arm(weekly, cfg),
        "diary_subjects_by_bin": dp.subjects_by_bin(weekly, cfg),
        "ecig_days_summary": dp.ecig_days_summary(weekly, cfg),
        "ecig_threshold_counts": dp.ecig_threshold_counts(weekly, cfg),
        "safety_measure_report": vp.safety_measure_report(vm, a),
        "measure_subject_counts": vp.measure_subject_counts(vm, a),
        "severe_symptoms": vp.severe_symptoms(vm, a, cfg),
        "ae_subject_counts": ae.ae_subject_counts(analysis),
        "ae_term_counts": ae.ae_term_counts(analysis),
        "ae_incidence": ae.ae_incidence(analysis),
        "protocol_violations": rp.protocol_violations(rec, a, cfg),
    }
    written = {"enrollment": enrl, "diary_daily": daily, "diary_weekly": weekly, "visit_measures": vm,
               "ae_clean": clean}
    for name, df in reports.items():
        written[name] = _save(spark, df, os.path.join(root, name))
    index = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(os.path.join(root, name)).alias("path")
        )
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, index)
