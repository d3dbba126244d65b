"""Rule-based document quality with a ledger of failure bits.

Every text is measured once. :func:`rule_ledger` stores the measurements and, for each rule of
:data:`RULES`, one bit of ``failed_rules`` that says whether the text fails it. What is kept is
decided afterwards by a :class:`Policy`, a named choice of rules: trying another policy, or asking
what a single rule costs (:func:`rule_ablation`), reads the ledger's integers and never the texts.

Defined results: a null text counts as empty, has all measurements 0 and fails ``few_words``. Rows
are judged one by one, so repeated rows, null ids and empty tables need no special care. Columns of
the input that have the name of a ledger column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text_blocks import WINDOW, TextBlock, text_blocks

#: What is measured, all as whole numbers:
#: n_words          words (runs without ASCII white space)
#: word_chars       code points in words
#: n_symbols        characters of SYMBOLS
#: n_lines          lines with a word
#: n_dup_lines      lines with a word that equal an earlier line of the text
#: n_repeat_words   words inside a five-word window that occurs twice or more in the text
#: n_shouts         words that end in two or more of the characters "!" and "?"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouts")
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_IS_SHOUT = np.isin(np.arange(256), [ord("!"), ord("?")])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that occur more than once, and of all their occurrences but one."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    any_copy, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_copy[order[:-1][same]] = True
    return any_copy | later, later


def _duplicate_lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line, per text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([block.offsets[1:], breaks]))
    first, last = np.searchsorted(block.word_starts, starts), np.searchsorted(block.word_starts, ends)
    full = last > first
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    _, later = _repeated(_in_text(block.span_hash(starts, ends), text))
    return np.bincount(text, minlength=len(block)), np.bincount(text[later], minlength=len(block))


def _in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that can be equal only within a text."""
    return keys ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407)


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The measurements of :data:`MEASURES` for each text of a block."""
    n_words = np.diff(block.word_bounds)
    windows, bounds = block.windows(WINDOW, short_texts=False)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(block)), counts)
    first_word = np.arange(len(windows)) + np.repeat(block.word_bounds[:-1] - bounds[:-1], counts)
    again, _ = _repeated(_in_text(windows, text))
    steps = np.zeros(len(block.word_starts) + 1, dtype=np.int64)
    steps[first_word[again]] += 1
    steps[first_word[again] + WINDOW] -= 1
    covered = np.cumsum(steps)[:-1] > 0
    ends = block.word_ends
    shouts = _IS_SHOUT[block.data[ends - 1]] & _IS_SHOUT[block.data[np.maximum(ends - 2, 0)]] & (ends - block.word_starts > 1)
    n_lines, n_dup_lines = _duplicate_lines(block)
    per_word = lambda values: np.bincount(block.word_text, weights=values, minlength=len(block)).astype(np.int64)
    return {
        "n_words": n_words,
        "word_chars": block.count(block.is_char_start & ~block.is_space),
        "n_symbols": block.count(_IS_SYMBOL[block.data]),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": per_word(covered),
        "n_shouts": per_word(shouts),
    }


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measurements(texts: pa.Array) -> pa.Array:
    found = [measure(b) for b in text_blocks(texts)]
    columns = [np.concatenate([f[m] for f in found]) if found else np.zeros(0) for m in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(MEASURES))


#: The rules: bit number -> (name, what a failing text looks like). A rule never changes its bit or
#: its meaning, so ledgers written earlier stay readable; new rules take new bits.
RULES: dict[int, tuple[str, str]] = {
    0: ("few_words", "n_words < 10"),
    1: ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    2: ("symbols", "10 * n_symbols > n_words"),
    3: ("repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    4: ("shouting", "100 * n_shouts > 30 * n_words"),
    5: ("long_words", "word_chars > 25 * n_words"),
    6: ("short_words", "word_chars < 2 * n_words"),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a text that fails any of them is not kept."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: bit for bit, (name, _) in RULES.items()}
        return sum(1 << bits[rule] for rule in self.rules)

    def keeps(self, failed: Column) -> Column:
        """True where none of the policy's rules failed."""
        return failed.bitwiseAND(F.lit(self.mask).cast("long")) == 0


BASE = Policy("base-1", ("few_words", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES.values()))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, a bit for each rule that a text fails."""
    # Nondeterministic only in name: it keeps the optimizer from measuring again for each use.
    measured = docs.withColumn("_measured", _measurements.asNondeterministic()(F.col(text_col)))
    out = measured.withColumns({m: F.col(f"_measured.{m}") for m in MEASURES}).drop("_measured")
    bits = [F.when(F.expr(fails), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")) for bit, (_, fails) in RULES.items()]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return out.withColumn("failed_rules", total)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with ``kept`` by the given policy."""
    return ledger.withColumn("kept", policy.keeps(F.col("failed_rules")))


def rule_ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that fail nothing else.

    The second count, ``only_this``, is what the policy would keep more without the rule. One pass
    of bitwise sums over ``failed_rules``; columns ``policy``, ``rule``, ``failed``, ``only_this``.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask).cast("long"))
    chosen = [(bit, name) for bit, (name, _) in RULES.items() if name in policy.rules]
    sums = [
        F.struct(
            F.lit(policy.name).alias("policy"),
            F.lit(name).alias("rule"),
            F.count(F.when(F.getbit(failed, F.lit(bit)) == 1, 1)).alias("failed"),
            F.count(F.when(failed == (1 << bit), 1)).alias("only_this"),
        ).alias(f"r{bit}")
        for bit, name in chosen
    ]
    return ledger.agg(*sums).select(F.inline(F.array(*[f"r{bit}" for bit, _ in chosen])))


def quality_filter(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with their own columns."""
    return apply_policy(rule_ledger(docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text")), "_text"), policy).where("kept").select("_row.*")
