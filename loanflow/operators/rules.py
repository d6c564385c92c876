"""Row-level data-quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline_outer,
    lit,
    struct,
    when,
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A named validation rule. A row violates it when ``broken`` is true; null counts as a pass.

    ``evidence`` is the offending value, reported to help correct the row.
    """

    name: str
    broken: Column
    evidence: Column | None = None


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether the row violates at least one rule. The result is never null."""
    return coalesce(reduce(or_, (rule.broken for rule in rules)), lit(False))


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the name of the first violated rule, or null. Later rules are not evaluated."""
    return coalesce(*(when(rule.broken, rule.name) for rule in rules))


def filter_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate any rule, with a ``failures`` array of rule names and raw values."""
    failures = array(*(when(rule.broken, _failure_struct(rule)) for rule in rules))
    return df.filter(violates_any(rules)).withColumn(
        "failures", array_compact(failures)
    )


def explode_failures(failing_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per violation, with the given columns, ``rule_name`` and ``raw_value``."""
    # The array is never empty; inline_outer only stops Spark from evaluating it twice to check.
    return failing_df.select(*columns, inline_outer("failures"))


def _failure_struct(rule: Rule) -> Column:
    raw_value = lit(None) if rule.evidence is None else rule.evidence
    return struct(
        lit(rule.name).alias("rule_name"), raw_value.cast("string").alias("raw_value")
    )
