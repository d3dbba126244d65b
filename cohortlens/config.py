"""Study constants.

Everything that ties the code to this particular trial lives here: how subject ids encode
project, site and cohort, the scheduled events, the randomization arms, the form labels and the
diary measures. Pipelines take a ``StudyConfig`` so that another study with the same export layout
only needs a different instance.
"""

from __future__ import annotations

from dataclasses import dataclass


def _weekly_events() -> tuple[str, ...]:
    return tuple(f"week_{i}_arm_1" for i in range(1, 17))


@dataclass(frozen=True)
class StudyConfig:
    # Character 1 of a subject id names the project.
    projects: tuple[tuple[str, str], ...] = (
        ("X", "Project 1"),
        ("Y", "Project 2"),
        ("Z", "Project 3"),
    )
    # Character 3 of a subject id names the site, in reporting order.
    sites: tuple[tuple[str, str], ...] = (
        ("A", "uvm"),
        ("B", "brown"),
        ("C", "jhu"),
    )
    # Character 4 equal to this digit marks a pilot subject; everyone else is a main-study subject.
    pilot_digit: str = "9"

    # Scheduled events in visit order; the session is the event name without the arm suffix.
    events: tuple[str, ...] = (
        "screening_arm_1",
        "baseline_1_arm_1",
        "baseline_2_arm_1",
    ) + _weekly_events()
    arm_suffix: str = "_arm_1"
    screening_event: str = "screening_arm_1"
    adverse_event_event: str = "baseline_1_arm_1"
    randomization_event: str = "baseline_2_arm_1"
    final_visit_event: str = "week_16_arm_1"

    # Randomization letters and the overall product group of each arm.
    arm_groups: tuple[tuple[str, str], ...] = (
        ("A3", "Cigarettes Only"),
        ("C3", "Cigarettes Only"),
        ("T3", "Cigarettes Only"),
        ("Q3", "Cigarettes Only"),
        ("D3", "E-cig Tobacco"),
        ("G3", "E-cig Tobacco"),
        ("S3", "E-cig Tobacco"),
        ("B3", "E-cig Preferred"),
        ("E3", "E-cig Preferred"),
        ("R3", "E-cig Preferred"),
    )

    # Screening ineligibility checkboxes and their reason labels, in reporting order.
    ineligibility_boxes: tuple[tuple[str, str], ...] = (
        ("sl_ineligible___1", "age"),
        ("sl_ineligible___2", "medical"),
        ("sl_ineligible___3", "other study"),
    )
    # Race checkboxes and their labels, in box order.
    race_boxes: tuple[tuple[str, str], ...] = (
        ("screen_race___1", "Am. Indian or Alask. Native"),
        ("screen_race___2", "Asian"),
        ("screen_race___3", "Black or African-American"),
        ("screen_race___4", "Native Hawaiian or Pacific Islander"),
        ("screen_race___5", "White"),
        ("screen_race___6", "Other race"),
    )
    several_races_label: str = "More than one race"
    latino_box: str = "screen_latino___0"

    # The twenty phone-diary measures, in output order.
    diary_measures: tuple[str, ...] = (
        "cigs", "studycigs", "nonstudycigs", "smokeless", "ecig", "pod", "npods",
        "studyecig", "studypod", "nstudypods", "nonstudyecig", "nonstudypod",
        "nnonstudypods", "nicrep", "irritability", "anxiety", "restlessness", "sad",
        "concentration", "sleep",
    )
    # Measures that arrive as text in the export.
    diary_text_measures: tuple[str, ...] = ("studycigs", "nonstudycigs")
    # Diary days of the experimental phase: 16 weeks of 7 days after the randomization call.
    diary_weeks: int = 16
    # Pre-randomization diary days that form the baseline week.
    baseline_days: tuple[int, int] = (2, 8)

    # Record dates are ISO text; one-digit months and days are accepted.
    record_date_format: str = "yyyy-M-d"

    # Visit-form column prefixes: odd weeks, even weeks and the randomization visit.
    odd_prefix: str = "podd_"
    even_prefix: str = "pevn_"
    even_suffix: str = "_all"
    baseline_prefix: str = "ps2_"
    # Visit symptoms coded on the weekly forms; the label that counts as severe.
    symptoms: tuple[str, ...] = ("cough", "dyspnea")
    severe_label: str = "Severe"
    # Alternative carbon-monoxide columns; a visit fills one of them.
    co_columns: tuple[str, ...] = ("co_baseline", "co_weekly")
    # The visit's date is the first filled of these columns.
    visit_date_columns: tuple[str, ...] = (
        "screen_date", "ps2_date", "podd_date_session", "pevn_date_session_all",
    )
    violation_fields: tuple[str, ...] = ("nonmed_note",)

    # Adverse-event codes that stand for score increases, with their fixed descriptions.
    score_change_codes: tuple[tuple[int, str], ...] = (
        (10012378, "BDI Category Increase"),
        (10002855, "OASIS Score Increase"),
        (10018065, "CPD Increase"),
    )
    # Descriptions that mention these words keep their own text instead of the term.
    score_change_words: tuple[str, ...] = ("bdi", "oasis", "cpd")

    # Prescreen test records carry one of these markers in their id (case-sensitive).
    prescreen_test_markers: tuple[str, ...] = ("-", "_", "copy", "incomplete", "empty")
    prescreen_min_date: str = "2020-10-01"
    # Prescreen answers summed as exclusion counts after the seven derived flags.
    prescreen_answer_counts: tuple[str, ...] = (
        "nic_rep", "quit_med", "quit_plans", "rolls_own", "pregnant", "other_research",
        "opiate_pain_meds",
    )

    # Field names of the sites' own prescreen exports and the columns they fill.
    prescreen_fields: tuple[tuple[str, str], ...] = (
        ("record_id", "redcap_id"), ("ps_date", "recruit_date"), ("ps_subject", "screen_subjectid"),
        ("ps_inelig_all", "elig_project_none"), ("ps_age", "age"), ("ps_cigs_per_day", "num_cigs"),
        ("ps_other_tobacco_days", "other_tobacco"), ("ps_dose_days", "length_dose"), ("ps_ecig_days", "ecig"),
        ("ps_smokes_daily", "daily_smoke"), ("ps_five_a_day", "five_per_day"), ("ps_nic_replacement", "nic_rep"),
        ("ps_quit_medicine", "quit_med"), ("ps_quit_plans", "quit_plans"), ("ps_rolls_own", "rolls_own"),
        ("ps_pregnant", "pregnant"), ("ps_other_research", "other_research"), ("ps_opiate_pain", "opiate_pain_meds"),
    )

    # Number of hash buckets used to lay out subject-keyed tables on disk.
    subject_buckets: int = 64

    @property
    def sessions(self) -> tuple[str, ...]:
        return tuple(e[: -len(self.arm_suffix)] for e in self.events)

    @property
    def site_names(self) -> tuple[str, ...]:
        return tuple(s for _, s in self.sites)

    def week_bins(self) -> tuple[tuple[str, str], ...]:
        """Visit session to four-week reporting bin."""
        bins = [("baseline_2", "baseline")]
        for w in range(1, self.diary_weeks + 1):
            lo = 4 * ((w - 1) // 4) + 1
            bins.append((f"week_{w}", f"weeks_{lo}-{lo + 3}"))
        return tuple(bins)

    def diary_week_bins(self) -> tuple[tuple[str, str], ...]:
        """Diary week label to four-week reporting bin."""
        bins = [("week0", "baseline")]
        for w in range(1, self.diary_weeks + 1):
            lo = 4 * ((w - 1) // 4) + 1
            bins.append((f"week{w:02d}", f"weeks_{lo}-{lo + 3}"))
        return tuple(bins)


DEFAULT = StudyConfig()
