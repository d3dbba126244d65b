"""cohortlens: Spark pipelines for a multi-site, longitudinal clinical trial.

From exported case-report records, daily phone-diary calls, adverse-event reports, site
prescreens and the randomization list, the package builds clean subject, visit and diary tables
and the safety-board reports on screening, enrollment, demographics, product use, adverse events
and safety measures by site and treatment arm.
"""

__version__ = "0.1.0"
