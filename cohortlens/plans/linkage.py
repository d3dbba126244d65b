"""Linking prescreened people to screened subjects by their contact details.

Pairs that share a specific detail are compared field by field. How telling each agreement is comes
from the data: the pairs are counted by their pattern of agreements, and expectation-maximisation
splits the patterns into those of one person and those of two (the Fellegi-Sunter model). Only the
pattern counts, a few hundred rows, reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import parse_record_date

FIELDS = ("first_name", "last_name", "birth_date", "phone", "zip")
#: Names within this many edited characters may be misspellings of each other.
MOST_EDITS = 2
_EQUAL, _NEAR, _DIFFERENT, _UNKNOWN = 2, 1, 0, -1


def normalized_contacts(contacts: DataFrame, id_col: str) -> DataFrame:
    """``id`` and the compared fields; details that say nothing (empty text, no date) become null."""
    filled = lambda text: F.nullif(F.lower(F.trim(text)), F.lit(""))
    digits = F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10))
    return contacts.select(
        F.col(id_col).alias("id"), filled(F.col("first_name")).alias("first_name"), filled(F.col("last_name")).alias("last_name"),
        parse_record_date(F.col("birth_date")).alias("birth_date"), F.nullif(digits, F.lit("")).alias("phone"), filled(F.col("zip")).alias("zip"),
    ).where("id is not null")


def _details(record: str = "") -> Column:
    """Details of which two records of a person almost always share one, and strangers hardly any."""
    def key(kind: str, *parts: Column) -> Column:
        return F.concat(F.lit(kind), *[F.concat(F.lit("|"), part.cast("string")) for part in parts])
    first, last, born, phone, zip_code = (F.col(record + name) for name in FIELDS)
    return F.array_compact(F.array(
        key("phone", phone), key("last", born, last), key("first", born, first), key("zip", born, zip_code),
        key("name", first, last, F.year(born)),
    ))


def candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct pairs (``a``, ``b``) of normalized contacts that share a detail, as structs.

    A pair that shares several details is taken at the first of them only. So the pairs, which outgrow the
    contacts where names are common, need no shuffle of their own to become distinct.
    """
    keyed = lambda df, name: df.distinct().select(F.struct("*").alias(name), F.explode(_details()).alias("key"))
    met = keyed(left, "a").join(keyed(right, "b"), "key")
    return met.where(F.col("key") == F.array_intersect(_details("a."), _details("b."))[0]).select("a", "b")


def agreement_levels() -> dict[str, Column]:
    """How well each field of a pair agrees; unknown if it is null on either side."""
    def level(name: str, near: Column) -> Column:
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        known = F.when(a == b, _EQUAL).when(near, _NEAR).otherwise(_DIFFERENT)
        return F.when(a.isNull() | b.isNull(), _UNKNOWN).otherwise(known)

    misspelt = lambda name: F.levenshtein(F.col(f"a.{name}"), F.col(f"b.{name}")) <= MOST_EDITS
    a, b = F.col("a.birth_date"), F.col("b.birth_date")
    swapped = (F.year(a) == F.year(b)) & (F.month(a) == F.dayofmonth(b)) & (F.dayofmonth(a) == F.month(b))
    near = {
        "first_name": misspelt("first_name"), "last_name": misspelt("last_name"),
        "birth_date": swapped | (F.abs(F.datediff(a, b)) <= 1), "phone": F.lit(False), "zip": F.lit(False),
    }
    return {name: level(name, near[name]) for name in FIELDS}


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that pairs of each agreement pattern are one person.

    ``patterns`` holds a level per field. Within the matches, and within the rest, fields are taken to
    agree independently; unknown fields are left out. The first guess is that a person agrees in most
    fields.
    """
    known = patterns != _UNKNOWN
    agree = np.where(known, patterns, 0).sum(axis=1) / np.maximum(2 * known.sum(axis=1), 1)
    match = np.where(agree > 0.6, 0.95, 0.05)
    for _ in range(rounds):
        log_odds = np.full(len(patterns), 0.0)
        share = (match @ counts + 1) / (counts.sum() + 2)
        log_odds += math.log(share / (1 - share))
        for field in range(patterns.shape[1]):
            yes, no = (np.array([(w * counts)[patterns[:, field] == lv].sum() + 0.01 for lv in (0, 1, 2)]) for w in (match, 1 - match))
            telling = np.log(yes / yes.sum()) - np.log(no / no.sum())
            log_odds += np.where(known[:, field], telling[np.where(known[:, field], patterns[:, field], 0)], 0)
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        done = np.abs(updated - match).max(initial=0) < 1e-9
        match = updated
        if done:
            break
    return match


def link_prescreens(prescreen_contacts: DataFrame, screening_contacts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The most probable screened subject of each prescreen: ``redcap_id``, ``screen_id``, ``probability``.

    Prescreens without a subject above ``threshold`` are left out. People whose first names are more
    than two edits apart and whose birth dates differ are never linked, however much else they share:
    relatives share last name, phone and address. Ties go to the smaller subject id.
    """
    from cohortlens.sources.tables import materialize

    pairs = candidate_pairs(normalized_contacts(prescreen_contacts, "redcap_id"), normalized_contacts(screening_contacts, "screen_id"))
    relatives = (F.levenshtein(F.col("a.first_name"), F.col("b.first_name")) > MOST_EDITS) & (F.col("a.birth_date") != F.col("b.birth_date"))
    pairs = pairs.where(~F.coalesce(relatives, F.lit(False)))
    pairs = pairs.select(F.col("a.id").alias("redcap_id"), F.col("b.id").alias("screen_id"), F.array(*agreement_levels().values()).alias("pattern"))
    # Pairs of one pattern are equally probable, so a prescreen needs the first subject of each pattern only.
    pairs = materialize(pairs.groupBy("redcap_id", "pattern").agg(F.min("screen_id").alias("screen_id"), F.count("*").alias("n")))
    counted = pairs.groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    patterns = np.array([r["pattern"] for r in counted], dtype=int).reshape(-1, len(FIELDS))
    chances = match_probabilities(patterns, np.array([r["n"] for r in counted], dtype=float))
    known = pairs.sparkSession.createDataFrame([(p.tolist(), float(c)) for p, c in zip(patterns, chances)], "pattern array<int>, probability double")
    best = pairs.join(F.broadcast(known), "pattern").groupBy("redcap_id").agg(
        F.max("probability").alias("probability"), F.min_by("screen_id", F.struct(-F.col("probability"), "screen_id")).alias("screen_id")
    )
    return best.where(F.col("probability") > threshold).select("redcap_id", "screen_id", "probability")


def link_quality(links: DataFrame, prescreens: DataFrame, screening_contacts: DataFrame) -> DataFrame:
    """One row: ``known`` prescreens that name a screened subject, how many were ``found`` and linked ``wrong``."""
    named = prescreens.select("redcap_id", F.col("screen_subjectid").alias("named")).dropna().distinct()
    named = named.join(screening_contacts.select(F.col("screen_id").alias("named")).distinct(), "named")
    met = named.join(links.select("redcap_id", "screen_id"), "redcap_id", "left")
    return met.agg(
        F.count("*").alias("known"), F.count_if(F.col("screen_id") == F.col("named")).alias("found"),
        F.count_if(F.col("screen_id") != F.col("named")).alias("wrong"),
    )
