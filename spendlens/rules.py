"""Labelling rule sets: ordered categories, allocations, budget targets, merchants.

Rule sets live in four small tables keyed by ``rule_set``:

* ``category_keywords`` (rule_set, category_pos, category, keyword_pos, keyword)
* ``category_allocations`` (rule_set, category, allocation)
* ``budget_targets`` (rule_set, position, allocation, budget_pct)
* ``known_merchants`` (rule_set, position, merchant)

A rule set that defines a section replaces the base set's section whole; a
section it does not define is taken from ``base``.  Order is part of the data:
the first matching category and the first matching merchant win.

Rules are configuration, not data: the tables are read whole and compiled into
ordered ``CASE WHEN ... contains``
expressions.  Matching then runs inside whole-stage code generation on every
executor, with no join, shuffle or broadcast of the ledger.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = "base"
SECTIONS = ("categories", "allocations", "budget_percentages", "known_merchants")
SECTION_TABLES = {
    "categories": "category_keywords",
    "allocations": "category_allocations",
    "budget_percentages": "budget_targets",
    "known_merchants": "known_merchants",
}

OTHER_CATEGORY = "Other"
OTHER_ALLOCATION = "other"


@dataclass(frozen=True)
class RuleTables:
    """The four rule tables as DataFrames."""

    category_keywords: DataFrame
    category_allocations: DataFrame
    budget_targets: DataFrame
    known_merchants: DataFrame

    def section(self, name: str) -> DataFrame:
        return getattr(self, SECTION_TABLES[name])


@dataclass(frozen=True)
class RuleSet:
    """One resolved rule set, ready to compile into Column expressions.

    ``categories`` holds (category, lower-cased keywords) in rule order,
    ``allocations`` (category, allocation) pairs, ``budget`` (position,
    allocation, budget_pct) in output order and ``merchants`` the known
    merchant names in list order with repeats removed.
    """

    name: str
    categories: tuple[tuple[str, tuple[str, ...]], ...]
    allocations: tuple[tuple[str, str], ...]
    budget: tuple[tuple[int, str, float], ...]
    merchants: tuple[str, ...]


def read_rule_tables(spark: SparkSession, root: str) -> RuleTables:
    """Read the four rule tables from a folder of ``<name>.parquet`` tables."""
    base = root.rstrip("/")
    return RuleTables(
        *[spark.read.parquet(f"{base}/{SECTION_TABLES[s]}.parquet") for s in SECTIONS]
    )


def _rows_by_set(rows: list) -> dict[str, list]:
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r["rule_set"], []).append(r)
    return out


def load_rule_sets(tables: RuleTables, names: list[str] | None = None) -> dict[str, RuleSet]:
    """Resolve rule sets by name (default: every set named in the tables).

    A set's section comes from its own rows when it has any, else from base.
    """
    # The four small tables travel in one job as JSON rows tagged by section.
    parts = [
        tables.category_keywords.select(
            "rule_set", "category_pos", "category", "keyword_pos", F.lower("keyword").alias("keyword")
        ),
        tables.category_allocations.select("rule_set", "category", "allocation"),
        tables.budget_targets.select("rule_set", "position", "allocation", "budget_pct"),
        tables.known_merchants.select("rule_set", "position", "merchant"),
    ]
    tagged = None
    for i, part in enumerate(parts):
        one = part.select(F.lit(i).alias("section"), F.to_json(F.struct(*part.columns)).alias("row"))
        tagged = one if tagged is None else tagged.unionByName(one)
    by_section: dict[int, list] = {0: [], 1: [], 2: [], 3: []}
    for r in tagged.collect():
        by_section[r["section"]].append(json.loads(r["row"]))
    kw, al, bt, km = (_rows_by_set(by_section[i]) for i in range(4))
    if names is None:
        names = sorted({BASE} | set(kw) | set(al) | set(bt) | set(km))

    def pick(section: dict, name: str) -> list:
        return section.get(name) or section.get(BASE) or []

    out = {}
    for name in names:
        cats: dict[str, tuple[int, list]] = {}
        for r in sorted(pick(kw, name), key=lambda r: (r["category_pos"], r["keyword_pos"])):
            pos, words = cats.setdefault(r["category"], (r["category_pos"], []))
            words.append(r["keyword"])
        categories = tuple(
            (c, tuple(ws)) for c, (_, ws) in sorted(cats.items(), key=lambda kv: kv[1][0])
        )
        allocations = tuple(
            sorted({(r["category"], r["allocation"]) for r in pick(al, name)})
        )
        budget = tuple(
            (r["position"], r["allocation"], float(r["budget_pct"]))
            for r in sorted(pick(bt, name), key=lambda r: r["position"])
        )
        seen: set[str] = set()
        merchants = []
        for r in sorted(pick(km, name), key=lambda r: r["position"]):
            if r["merchant"] not in seen:
                seen.add(r["merchant"])
                merchants.append(r["merchant"])
        out[name] = RuleSet(name, categories, allocations, budget, tuple(merchants))
    return out


def load_rule_set(tables: RuleTables, name: str = BASE) -> RuleSet:
    """Resolve one rule set by name."""
    return load_rule_sets(tables, [name])[name]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def category_expr(rules: RuleSet, description: Column, lowered: Column | None = None) -> Column:
    """First category in rule order with a keyword inside the lower-cased text.

    Matching is by substring, also inside words; null, empty or unmatched
    descriptions give 'Other'.  Pass ``lowered`` (a column holding
    ``lower(description)``) to lower-case each row once instead of once per
    keyword test.
    """
    low = F.lower(description) if lowered is None else lowered
    expr = None
    for category, keywords in rules.categories:
        cond = _any([low.contains(F.lit(k)) for k in keywords])
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    matched = F.lit(OTHER_CATEGORY) if expr is None else expr.otherwise(F.lit(OTHER_CATEGORY))
    empty = description.isNull() | (description == F.lit(""))
    return F.when(empty, F.lit(OTHER_CATEGORY)).otherwise(matched)


def allocation_expr(rules: RuleSet, category: Column) -> Column:
    """Allocation mapped to exactly this category name, else 'other'."""
    expr = None
    for cat, alloc in rules.allocations:
        cond = category == F.lit(cat)
        expr = F.when(cond, F.lit(alloc)) if expr is None else expr.when(cond, F.lit(alloc))
    return F.lit(OTHER_ALLOCATION) if expr is None else expr.otherwise(F.lit(OTHER_ALLOCATION))


def known_merchant_expr(rules: RuleSet, cleaned: Column) -> Column:
    """First listed merchant, in list order, occurring inside the cleaned text."""
    expr = None
    for m in rules.merchants:
        cond = cleaned.contains(F.lit(m))
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return F.lit(None).cast("string") if expr is None else expr


def by_rule_set(rule_sets: dict[str, RuleSet], rule_set: Column, build) -> Column:
    """Choose ``build(rules)`` by the value of a rule-set column (base otherwise)."""
    expr = None
    for name, rules in sorted(rule_sets.items()):
        if name == BASE:
            continue
        cond = rule_set == F.lit(name)
        expr = F.when(cond, build(rules)) if expr is None else expr.when(cond, build(rules))
    base = build(rule_sets[BASE])
    return base if expr is None else expr.otherwise(base)
