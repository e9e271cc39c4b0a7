"""Quality rules as a bitmask ledger.

Every rule is evaluated once per text. The ledger keeps the measurements and one failure bit per
rule, so that a policy (a named set of enforced rules) is applied, changed or compared later with
bit operations alone, without reading the texts again.

Null and empty texts have no words and fail ``few_words``. A ledger has one row per input row, so
repeated rows are judged alike; an empty table gives an empty ledger.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.text_arrays import (
    NOT_SPACE, SpanIds, join_ids, per_text, runs, text_blocks, windows,
)

REPEAT_WINDOW = 8

#: Each rule's failure condition over the measurements. A rule's bit is its place in this table:
#: append new rules, never reorder them, or stored ledgers change their meaning.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_upper"] > m["word_chars"],
}

#: Which rules each policy version enforces.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True


def _repeated(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ids occur at least twice, and which of those stand after an equal one."""
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    twice, later = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _measure_block(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    in_word = NOT_SPACE[data]
    span_ids = SpanIds(data)
    starts, ends = runs(in_word, offsets)
    first_word = np.searchsorted(starts, offsets)
    text_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))

    phrases = windows(span_ids(starts, ends), REPEAT_WINDOW)
    begins = np.flatnonzero(text_of_word[:len(phrases)] == text_of_word[len(starts) - len(phrases):])
    twice, _ = _repeated(join_ids(phrases[begins], text_of_word[begins].astype(np.uint64)))
    size = len(starts) + 1
    cover = np.bincount(begins[twice], minlength=size) - np.bincount(begins[twice] + REPEAT_WINDOW, minlength=size)

    line_starts = np.union1d(offsets[:-1], np.flatnonzero(data == 0x0A) + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts, len(data))[1:]
    line_ends -= data[line_ends - 1] == 0x0A
    words_before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(in_word, out=words_before[1:])
    full = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    text_of_line = np.searchsorted(offsets, line_starts, "right") - 1
    _, later = _repeated(join_ids(span_ids(line_starts, line_ends), text_of_line.astype(np.uint64)))

    n = len(offsets) - 1
    return [
        np.diff(first_word),
        per_text(in_word & ((data & 0xC0) != 0x80), offsets),
        per_text(_SYMBOL[data], offsets),
        np.bincount(text_of_line, minlength=n),
        np.bincount(text_of_line[later], minlength=n),
        per_text(np.cumsum(cover[:-1]) > 0, first_word),
        per_text(_UPPER[data], offsets),
    ]


def _measure(texts: pa.Array) -> pa.Array:
    blocks = [_measure_block(*block) for block in text_blocks(texts)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*blocks)] or [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))


def measurements(text: Column) -> Column:
    """A struct of every measurement that the rules need, for each whole text."""
    return F.arrow_udf(_measure, "struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")(text)


def rule_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def failed_bits(measured: Column) -> Column:
    """One bit for each rule that the measurements fail."""
    bits = [F.when(fails(measured), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed``, the bits of failed rules."""
    measured = docs.select(F.col(id_column).alias("doc_id"), measurements(F.col(text_column)).alias("m"))
    return measured.select("doc_id", "m.*", failed_bits(F.col("m")).alias("failed"))


def passes(failed: Column, policy: str) -> Column:
    """Whether no rule that the policy enforces has failed."""
    return failed.bitwiseAND(F.lit(rule_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each enforced rule: how many documents fail it, and how many only it rejects."""
    enforced = F.col("failed").bitwiseAND(F.lit(rule_mask(policy)).cast("long"))
    columns = []
    for rule in POLICIES[policy]:
        bit = 1 << list(RULES).index(rule)
        columns.append(F.struct(F.lit(rule).alias("rule"),
                                F.count_if(enforced.bitwiseAND(F.lit(bit).cast("long")) != 0).alias("failing"),
                                F.count_if(enforced == bit).alias("failing_alone")))
    return ledger.agg(F.array(*columns).alias("r")).select(F.inline("r"))


def keep_good_documents(docs: DataFrame, policy: str = "v1", text_column: str = "text") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    return docs.where(passes(failed_bits(measurements(F.col(text_column))), policy))
