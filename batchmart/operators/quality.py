"""Declarative data-quality rules compiled into one aggregate per feed.

A rule set is plain data (``Check`` values). ``profile`` turns a feed into one
row per batch holding every counter the rules need, in a single scan and a
single shuffle of partial aggregates. ``evaluate`` attaches the verdicts of
all checks as an ordered array per batch, from which the long report, the
gate verdict and per-rule views are cheap projections.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmart.functions import is_filled

NON_EMPTY = "non_empty"
UNIQUE = "unique"
NOT_NULL = "not_null"
NON_NEGATIVE = "non_negative"
COMPLETENESS = "completeness"


@dataclass(frozen=True)
class Check:
    """One quality check of one feed.

    ``segment`` and ``min_ratio`` apply to completeness checks: the share of
    rows of the segment (``segment_col`` equal to ``segment``) whose
    ``column`` is filled must reach ``min_ratio``; an empty segment passes.
    """

    ordinal: int
    feed: str
    rule: str
    column: str | None = None
    segment: str | None = None
    segment_col: str = "booking_type"
    min_ratio: float | None = None


@dataclass(frozen=True)
class FeedRules:
    """The checks of one feed and the prefix of its failure messages."""

    feed: str
    prefix: str
    checks: tuple[Check, ...]


def _name(kind: str, check: Check) -> str:
    return f"_{kind}_{check.ordinal}"


def _rows(feed: str) -> str:
    return f"_rows_{feed}"


def _counters(rules: FeedRules) -> dict[str, Column]:
    aggs: dict[str, Column] = {_rows(rules.feed): F.count(F.lit(1))}
    for c in rules.checks:
        if c.rule == UNIQUE:
            aggs[_name("nonnull", c)] = F.count(F.col(c.column))
            aggs[_name("distinct", c)] = F.count_distinct(F.col(c.column))
        elif c.rule == NOT_NULL:
            aggs[_name("bad", c)] = F.count_if(F.col(c.column).isNull())
        elif c.rule == NON_NEGATIVE:
            aggs[_name("bad", c)] = F.count_if(F.col(c.column) < 0)
        elif c.rule == COMPLETENESS:
            in_seg = F.col(c.segment_col) == F.lit(c.segment)
            aggs[_name("seg", c)] = F.count_if(in_seg)
            aggs[_name("filled", c)] = F.count_if(in_seg & is_filled(c.column))
    return aggs


def profile(df: DataFrame, rules: FeedRules) -> DataFrame:
    """One row per batch with every counter the feed's checks need.

    Additive counters come from one aggregate by batch, which combines fully
    on the map side. The distinct count of the uniqueness check is a separate
    aggregate by (batch, key) that shuffles only those two columns, spread
    over many tasks even for one large batch; the two results are joined on
    the batch label (one row per batch each).
    """
    return merged_profile(partial_profile(df, rules), key_partials(df, rules), rules)


def percent(ratio: Column) -> Column:
    """A ratio as a percentage with two decimals, e.g. 0.3333 -> '33.33%'."""
    return F.concat(F.format_string("%.2f", F.bround(ratio * F.lit(100.0), 2)), F.lit("%"))


def _verdict(c: Check, prefix: str) -> Column:
    rows = F.col(_rows(c.feed))
    ratio = F.lit(None).cast("double")
    if c.rule == NON_EMPTY:
        violations = F.when(rows == 0, F.lit(1)).otherwise(F.lit(0))
        total = rows
        passed = rows > 0
        text = F.lit("Size is 0")
    elif c.rule == UNIQUE:
        total = F.col(_name("nonnull", c))
        violations = total - F.col(_name("distinct", c))
        passed = violations == 0
        text = F.lit(f"{c.column} is not unique")
    elif c.rule in (NOT_NULL, NON_NEGATIVE):
        violations = F.col(_name("bad", c))
        total = rows
        passed = violations == 0
        word = "null" if c.rule == NOT_NULL else "negative"
        text = F.lit(f"{c.column} has {word} values")
    elif c.rule == COMPLETENESS:
        total = F.col(_name("seg", c))
        filled = F.col(_name("filled", c))
        violations = total - filled
        ratio = F.when(total > 0, filled.cast("double") / total.cast("double"))
        passed = (total == 0) | (ratio >= F.lit(c.min_ratio))
        text = F.concat(F.lit(f"{c.column} completeness is "), percent(ratio))
    else:
        raise ValueError(f"unknown rule {c.rule}")
    return F.struct(
        F.lit(c.feed).alias("feed"),
        F.lit(c.ordinal).cast("int").alias("ordinal"),
        F.lit(c.rule).alias("rule"),
        F.lit(c.column).cast("string").alias("column_name"),
        violations.cast("bigint").alias("violations"),
        total.cast("bigint").alias("total"),
        passed.alias("passed"),
        F.when(~passed, F.concat(F.lit(prefix), text)).alias("message"),
        ratio.alias("ratio"),
        F.lit(c.segment).cast("string").alias("segment"),
    )


def evaluate(batches: DataFrame, profiles: Sequence[tuple[FeedRules, DataFrame]]) -> DataFrame:
    """Per expected batch, the array ``checks`` of every verdict in ordinal order.

    ``batches`` lists the expected batch labels (``date_str``). A feed with no
    rows in a batch gets zero counters, so it fails its non-empty check and
    passes the others. Profiles hold one row per batch, so these joins are
    between batch-sized tables.
    """
    out = batches.select("date_str").distinct()
    verdicts = []
    for rules, prof in profiles:
        out = out.join(prof, "date_str", "left")
        names = list(_counters(rules))
        out = out.withColumns({n: F.coalesce(F.col(n), F.lit(0).cast("bigint")) for n in names})
        verdicts += [(c.ordinal, _verdict(c, rules.prefix)) for c in rules.checks]
    ordered = [v for _, v in sorted(verdicts, key=lambda x: x[0])]
    return out.select("date_str", F.array(*ordered).alias("checks"))


def only(rules: FeedRules, rule: str) -> FeedRules:
    """The feed's checks of one rule kind."""
    return FeedRules(rules.feed, rules.prefix, tuple(c for c in rules.checks if c.rule == rule))


def verdicts(profiled: DataFrame, rules: FeedRules) -> DataFrame:
    """One row per profiled batch and check of one feed."""
    checks = F.array(*[_verdict(c, rules.prefix) for c in rules.checks])
    return profiled.select("date_str", F.inline(checks))


REPORT_COLUMNS = ["date_str", "feed", "ordinal", "rule", "column_name", "violations", "total",
                  "passed", "message"]


def report(evaluated: DataFrame) -> DataFrame:
    """Long report: one row per batch and check."""
    return (evaluated.select("date_str", F.inline("checks"))
                     .select(*REPORT_COLUMNS))


def gate(evaluated: DataFrame) -> DataFrame:
    """Per batch: passed, and the ordinal and message of the first failing check."""
    first = F.get(F.filter("checks", lambda c: ~c["passed"]), 0)
    return evaluated.select(
        "date_str",
        first.isNull().alias("passed"),
        first["ordinal"].alias("failed_ordinal"),
        first["message"].alias("message"))


def checks_of(evaluated: DataFrame, rule: str) -> DataFrame:
    """The verdicts of one rule kind, one row per batch and check."""
    return (evaluated.select("date_str", F.inline("checks"))
                     .filter(F.col("rule") == F.lit(rule)))


def broken_rules(rules: FeedRules, extra_null: dict[str, Column] | None = None) -> Column:
    """Array of the row-level rules that a feed row breaks, each with its column.

    Uniqueness and emptiness are properties of a batch, not of a row, so only
    not-null, non-negative and completeness ('blank') rules count. ``extra_null``
    gives another condition than NULL for columns that must hold a value.
    """
    extra_null = extra_null or {}
    hits = []
    for c in rules.checks:
        if c.rule == NOT_NULL:
            cond = extra_null.get(c.column, F.col(c.column).isNull())
            hits.append(F.when(cond, F.struct(F.lit(NOT_NULL).alias("rule"), F.lit(c.column).alias("column_name"))))
        elif c.rule == NON_NEGATIVE:
            hits.append(F.when(F.col(c.column) < 0,
                               F.struct(F.lit(NON_NEGATIVE).alias("rule"), F.lit(c.column).alias("column_name"))))
        elif c.rule == COMPLETENESS:
            cond = (F.col(c.segment_col) == F.lit(c.segment)) & ~is_filled(c.column)
            hits.append(F.when(cond, F.struct(F.lit("blank").alias("rule"), F.lit(c.column).alias("column_name"))))
    return F.array_compact(F.array(*hits))


def violations(df: DataFrame, rules: FeedRules, row_id: str) -> DataFrame:
    """One row per feed row and broken rule (row-level view of the counters)."""
    return (df.select(F.lit(rules.feed).alias("feed"), "date_str", "source_file",
                      F.col(row_id).alias("row_id"), broken_rules(rules).alias("_broken"))
              .filter(F.size("_broken") > 0)
              .select("feed", "date_str", "source_file", "row_id", F.inline("_broken")))


def _unique_check(rules: FeedRules) -> Check | None:
    found = [c for c in rules.checks if c.rule == UNIQUE]
    if len(found) > 1:
        raise ValueError("incremental profiles support one uniqueness check per feed")
    return found[0] if found else None


def partial_profile(df: DataFrame, rules: FeedRules) -> DataFrame:
    """Additive counters per batch for part of a feed (no distinct counts).

    Partial profiles of disjoint parts sum to the profile of the whole;
    distinct key counts come from ``key_partials`` instead.
    """
    aggs = {n: e for n, e in _counters(rules).items() if not n.startswith("_distinct_")}
    return df.groupBy("date_str").agg(*[e.alias(n) for n, e in aggs.items()])


def key_partials(df: DataFrame, rules: FeedRules) -> DataFrame:
    """Non-NULL key values per batch of part of a feed, with their row counts."""
    c = _unique_check(rules)
    if c is None:
        return df.limit(0).select("date_str", F.lit(None).cast("bigint").alias("key"),
                                  F.lit(0).cast("bigint").alias("n"))
    return (df.filter(F.col(c.column).isNotNull())
              .groupBy("date_str", F.col(c.column).cast("bigint").alias("key"))
              .agg(F.count(F.lit(1)).alias("n")))


def merged_profile(partials: DataFrame, keys: DataFrame, rules: FeedRules) -> DataFrame:
    """Combine partial profiles and key partials into the profile of the whole."""
    names = [n for n in _counters(rules) if not n.startswith("_distinct_")]
    summed = partials.groupBy("date_str").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    c = _unique_check(rules)
    if c is None:
        return summed
    distinct = (keys.select("date_str", "key").distinct()
                    .groupBy("date_str").agg(F.count(F.lit(1)).alias(_name("distinct", c))))
    return (summed.join(distinct, "date_str", "left")
                  .withColumn(_name("distinct", c), F.coalesce(F.col(_name("distinct", c)), F.lit(0).cast("bigint"))))
