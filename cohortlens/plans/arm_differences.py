"""Adverse-event terms that differ between product groups: a permutation test over all terms at once.

If the product made no difference, any other assignment of groups to subjects would have been as likely.
The test compares each term's chi-squared statistic with its values under random reassignments, and the
largest statistic of any term with the largest under each reassignment, which corrects for the many
terms. Reassignments keep the group sizes of each project.

No subjects are shuffled for it. They are numbered, and every reassignment is a keyed permutation of
these numbers that each row evaluates for itself. So one pass over the subjects counts all reassignments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import cohort_of, project_of
from cohortlens.sources.tables import materialize

#: Random reassignments, and how many are counted together. With these, a p-value's standard error is at most 0.005.
REASSIGNMENTS, CHUNK = 10_000, 250
#: Tasks that count; each sends one small table per chunk.
COUNTING_TASKS = 32
_BUCKETS = 1024


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers from others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Where keyed permutations of ``0 .. size - 1`` send the numbers: one row per number, a column per key.

    A number's halves are mixed in turn, which permutes a power of four; results outside the range are
    sent on until they fall into it. Small ranges are permuted within a larger one, as there are few
    ways to mix a handful of bits.
    """
    half = max(5, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def step(x: np.ndarray, key: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for turn in range(4):
            left, right = right, left ^ (mixed(right + key + np.uint64(turn << 60)) & low)
        return left << np.uint64(half) | right

    with np.errstate(over="ignore"):
        key = np.broadcast_to(mixed(keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), (len(numbers), len(keys)))
        out = step(np.broadcast_to(numbers.astype(np.uint64)[:, None], key.shape), key)
        outside = out >= size
        while outside.any():
            out[outside] = step(out[outside], key[outside])
            outside = out >= size
    return out.astype(np.int64)


def chi_squared(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pearson's statistic of groups (last axis) against having a term or not; 0 where it is undefined."""
    present = sizes > 0
    counts, sizes = counts[..., present].astype(float), sizes[present].astype(float)
    share = counts.sum(axis=-1, keepdims=True) / max(sizes.sum(), 1)
    expected = sizes * share
    with np.errstate(divide="ignore", invalid="ignore"):
        value = ((counts - expected) ** 2 / (expected * (1 - share))).sum(axis=-1)
    return np.where((share[..., 0] > 0) & (share[..., 0] < 1), value, 0.0)


def _numbered_subjects(arms: DataFrame, groups: list[str], cfg: StudyConfig) -> DataFrame:
    """Main-study subjects in exactly one group, numbered within their project from 0.

    Numbers run through hashed buckets of ids, so no task holds all subjects of a project.
    """
    one = arms.groupBy("screen_id").agg(F.collect_set("overall_group").alias("groups"))
    one = one.where((F.size("groups") == 1) & (cohort_of(F.col("screen_id"), cfg) == "proper"))
    one = one.select("screen_id", project_of(F.col("screen_id"), cfg).alias("project"), F.array_position(F.array(*map(F.lit, groups)), F.col("groups")[0]).alias("grp"))
    one = one.where("project is not null").withColumn("bucket", F.pmod(F.xxhash64("screen_id"), F.lit(_BUCKETS)))
    sizes = one.groupBy("project", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("project").orderBy("bucket")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("project", "bucket").orderBy("screen_id")) - 1
    return one.withColumn("within", within).join(sizes.select("project", "bucket", before.alias("before")), ["project", "bucket"]).select(
        "screen_id", "project", (F.col("grp") - 1).cast("int").alias("grp"), (F.col("before") + F.col("within")).alias("number")
    )


def ae_arm_differences(analysis: DataFrame, arms: DataFrame, reassignments: int = REASSIGNMENTS, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per reported term the subjects of each product group with it, the statistic and both p-values.

    ``analysis`` is the adverse-event analysis set. Terms come from the terminology, a fixed lookup, so
    counts per term and reassignment have a fixed size.
    """
    groups = list(dict.fromkeys(group for _, group in cfg.arm_groups))
    names = [g.lower().replace("-", "").replace(" ", "_") for g in groups]
    subjects = materialize(_numbered_subjects(arms, groups, cfg))
    sizes = {r["project"]: np.array(r["sizes"]) for r in subjects.groupBy("project").agg(F.array(*[F.count_if(F.col("grp") == g) for g in range(len(groups))]).alias("sizes")).collect()}
    projects = sorted(sizes)
    reported = analysis.select("screen_id", "ctcae_term").dropna().distinct().join(subjects, "screen_id")
    reported = materialize(reported.select("ctcae_term", "project", "grp", "number"))
    seen = reported.groupBy("ctcae_term").agg(*[F.count_if(F.col("grp") == g).alias(n) for g, n in enumerate(names)]).orderBy("ctcae_term").collect()
    terms = {r["ctcae_term"]: i for i, r in enumerate(seen)}
    counts = np.array([[r[n] for n in names] for r in seen], dtype=np.int64).reshape(-1, len(groups))
    total = sum(sizes.values(), np.zeros(len(groups), dtype=np.int64))
    observed = chi_squared(counts, total)
    chunks = -(-reassignments // CHUNK)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each chunk, how many subjects of each group have each term under each reassignment."""
        sums = np.zeros((chunks, len(terms), CHUNK, len(groups)), dtype=np.int32)
        for rows in batches:
            for p, project in enumerate(projects):
                own = rows[rows["project"] == project]
                of_term = own["ctcae_term"].map(terms).to_numpy()
                numbers, which = np.unique(own["number"].to_numpy(), return_inverse=True)
                ends = np.cumsum(sizes[project])
                for c in range(chunks if len(own) else 0):
                    keys = (np.arange(c * CHUNK, (c + 1) * CHUNK) * len(projects) + p + 1)
                    group = np.searchsorted(ends, permuted(numbers, int(ends[-1]), keys), side="right")
                    for g in range(len(groups)):
                        np.add.at(sums[c, :, :, g], of_term, (group == g)[which])
        yield pd.DataFrame({"chunk": range(chunks), "sums": [s.tobytes() for s in sums]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """How often each term's own statistic, and the largest of all terms, reaches the observed one."""
        sums = np.zeros((len(terms), CHUNK, len(groups)), dtype=np.int64)
        for part in rows["sums"]:
            sums += np.frombuffer(part, dtype=np.int32).reshape(sums.shape)
        found = chi_squared(sums, total)
        least = observed[:, None] * (1 - 1e-9) - 1e-12  # equal values may differ by rounding
        return pd.DataFrame({"term": range(len(terms)), "own": (found >= least).sum(axis=1), "any": (found.max(axis=0) >= least).sum(axis=1)})

    if not terms:
        reached = subjects.sparkSession.createDataFrame([], "term int, own bigint, any bigint")
    else:
        parts = reported.repartition(COUNTING_TASKS, "number").mapInPandas(count, "chunk int, sums binary")
        reached = parts.groupBy("chunk").applyInPandas(compare, "term int, own bigint, any bigint")
    shares = reached.groupBy("term").agg(*[(F.sum(c) / (chunks * CHUNK)).alias(c) for c in ("own", "any")])
    fixed = [(i, t, *map(int, counts[i]), float(observed[i])) for t, i in terms.items()]
    fixed = subjects.sparkSession.createDataFrame(fixed, "term int, ctcae_term string, " + "".join(f"{n} bigint, " for n in names) + "statistic double")
    return fixed.join(shares, "term").select("ctcae_term", *names, "statistic", F.col("own").alias("p_value"), F.col("any").alias("p_adjusted"))
