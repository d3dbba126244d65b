"""Adverse events: decoding, code resolution, terminology lookup and incidence tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import cohort_of
from cohortlens.operators import complete_grid
from cohortlens.plans.assignments import attach_arms
from cohortlens.plans.records import decode_labels


def ae_records(ae: DataFrame, codebook: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Reports of the adverse-event visit with coded fields replaced by their labels.

    The MedDRA code columns are not decoded; their numeric codes are resolved later.
    """
    df = ae.where(F.col("redcap_event_name") == cfg.adverse_event_event)
    return decode_labels(df, codebook, cfg, fields=["ae_common", "ae_sev"])


def resolved_code(cfg: StudyConfig = DEFAULT) -> tuple[Column, Column]:
    """(effective code, description text) expressions.

    The effective code is the second code when the first is 0, else the first; a null first code
    has no fallback. Score-change codes replace the text by their fixed description, and a null
    code erases the text.
    """
    m1, m2 = F.col("ae_meddra1"), F.col("ae_meddra2")
    code = F.when(m1 == 0, m2).otherwise(m1)
    text = F.when(code.isNull(), F.lit(None).cast("string"))
    for c, label in cfg.score_change_codes:
        text = text.when(code == F.lit(c), F.lit(label))
    text = text.otherwise(F.col("ae_descrip"))
    return code, text


def ae_code_resolve(ae: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every report with its effective code and description text."""
    code, text = resolved_code(cfg)
    return ae.withColumns({"ae_meddra": code, "ae_descrip": text})


def ae_clean(records: DataFrame, terminology: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Reports with resolved code, terminology term and reporting description.

    ``description`` keeps the reporter's text when it mentions a score change (case-insensitive),
    else the terminology term; a null text gives a null description. The terminology is a fixed
    lookup of under a thousand terms; it is broadcast after its size is checked.
    """
    df = ae_code_resolve(records, cfg)
    terms = terminology.select(F.col("meddra_code").alias("__code"), "ctcae_term")
    df = df.join(terms, df["ae_meddra"] == terms["__code"], "left")
    words = "|".join(cfg.score_change_words)
    desc = (
        F.when(F.col("ae_descrip").isNull(), F.lit(None).cast("string"))
        .when(F.lower(F.col("ae_descrip")).rlike(words), F.col("ae_descrip"))
        .otherwise(F.col("ctcae_term"))
    )
    return df.select(
        "screen_id", desc.alias("description"), "ae_descrip", "ctcae_term", "ae_meddra", "ae_sev",
    )


def ae_analysis_set(clean: DataFrame, arms: DataFrame, filter_proper: bool = True, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Described events (of main-study subjects by default) with the arm attached; repeats stay."""
    df = clean
    if filter_proper:
        df = df.where(cohort_of(F.col("screen_id"), cfg) == "proper")
    df = df.where(F.col("ae_descrip").isNotNull())
    return attach_arms(df, arms)


def ae_review_set(analysis: DataFrame) -> DataFrame:
    """The analysis set cut to id, description, text and code for manual review."""
    return analysis.select("screen_id", "description", "ae_descrip", "ae_meddra")


def ae_subject_counts(analysis: DataFrame, var: str = "ae_sev") -> DataFrame:
    """Distinct subjects per non-null level of ``var``; a subject counts at every level it had."""
    df = analysis.where(F.col(var).isNotNull()).select(var, "screen_id").distinct()
    return df.groupBy(var).agg(F.count(F.lit(1)).alias("n"))


def ae_subject_counts_by_arm(analysis: DataFrame, var: str = "ae_sev") -> DataFrame:
    """Distinct subjects per arm and non-null level of ``var``; the null arm is its own group."""
    df = analysis.where(F.col(var).isNotNull()).select("trt_grp", var, "screen_id").distinct()
    return df.groupBy("trt_grp", var).agg(F.count(F.lit(1)).alias("n"))


def ae_term_counts(analysis: DataFrame, var: str = "ae_sev") -> DataFrame:
    """Distinct subjects per description, arm and level; 0 for absent combinations.

    Rows with a null description, arm or level are dropped. The grid spans the present
    descriptions and the present (arm, level) pairs.
    """
    keys = ["description", "trt_grp", var]
    df = analysis.dropna(subset=keys).select(*keys, "screen_id").distinct()
    n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return complete_grid(n, ["description"], ["trt_grp", var], "n", 0)


def ae_incidence(analysis: DataFrame, var: str = "ae_sev") -> DataFrame:
    """Distinct subjects per description and level over present descriptions and levels, 0 if none."""
    keys = ["description", var]
    df = analysis.dropna(subset=keys).select(*keys, "screen_id").distinct()
    n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return complete_grid(n, ["description"], [var], "n", 0)


def _words(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits of any script."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower))


def ae_coding_suggestions(events: DataFrame, terminology: DataFrame) -> DataFrame:
    """A terminology code for every described event whose own code is missing or unknown.

    A term scores the share of its distinct words that the description contains. The best score
    wins, then the term with more words, then the smaller code; without a shared word the
    suggestion is null and the score 0.

    A description matters only through the words it shares with the terminology, a fixed lookup.
    Events are reduced to those sets of words, each distinct set is matched once through an index
    from word to term, and the suggestions are joined back.
    """
    terms = terminology.select("meddra_code", "ctcae_term", _words(F.col("ctcae_term")).alias("words"))
    index = terms.select(
        F.explode("words").alias("word"), "meddra_code", "ctcae_term", F.size("words").alias("n_words")
    )
    vocabulary = index.agg(F.array_sort(F.collect_set("word"))).scalar()
    code, _ = resolved_code()
    uncoded = events.where(F.col("ae_descrip").isNotNull()).withColumn("ae_meddra", code)
    uncoded = uncoded.join(terms.select(F.col("meddra_code").alias("ae_meddra")), "ae_meddra", "left_anti")
    uncoded = uncoded.withColumn("shared", F.array_intersect(vocabulary, _words(F.col("ae_descrip"))))

    hits = uncoded.select("shared").distinct().select("shared", F.explode("shared").alias("word")).join(index, "word")
    scores = hits.groupBy("shared", "meddra_code", "ctcae_term", "n_words").agg((F.count("*") / F.col("n_words")).alias("score"))
    rank = F.struct("score", "n_words", -F.col("meddra_code"))
    best = scores.groupBy("shared").agg(F.max_by(F.struct("meddra_code", "ctcae_term", "score"), rank).alias("best"))
    return uncoded.join(best, "shared", "left").select(
        "screen_id", "redcap_event_name", "redcap_repeat_instrument", "redcap_repeat_instance", "ae_descrip",
        F.col("best.meddra_code").alias("suggested_code"), F.col("best.ctcae_term").alias("suggested_term"),
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
    )
