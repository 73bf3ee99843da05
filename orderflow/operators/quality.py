"""Declarative quality rules ("expectations") with warn, drop and fail actions.

A rule holds when its SQL predicate is true; NULL counts as a violation.
All rules see the same standardised row and are counted before any drop.
``fail`` outranks ``drop``: a row that breaks a fail rule aborts the job even
if a drop rule would have removed it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r} for rule {self.name}")

    def holds(self) -> Column:
        """True when the row passes; NULL predicate results count as failures."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def with_action(self, action: str) -> "Rule":
        return Rule(self.name, self.predicate, action)


# The six silver expectations, in order.
SILVER_RULES: tuple[Rule, ...] = (
    Rule("valid_order_id", "order_id IS NOT NULL", "warn"),
    Rule("valid_customer_id", "customer_id IS NOT NULL", "warn"),
    Rule("valid_total_amount", "total_amount > 0", "warn"),
    Rule("valid_quantity", "quantity > 0 AND quantity <= 100", "warn"),
    Rule("valid_order_status", "order_status IN ('PLACED', 'CONFIRMED', 'CANCELLED')", "drop"),
    Rule("valid_product_id", "product_id IS NOT NULL", "fail"),
)


def replace_action(rules: tuple[Rule, ...], name: str, action: str) -> tuple[Rule, ...]:
    """The rules with one rule's action changed (e.g. fail -> drop to skip a poison message)."""
    if name not in {r.name for r in rules}:
        raise KeyError(name)
    return tuple(r.with_action(action) if r.name == name else r for r in rules)


def failure_message(rule: Rule) -> str:
    return f"Expectation {rule.name} violated: {rule.predicate}"


def passes(rules: tuple[Rule, ...]) -> Column:
    """True for rows that break neither a drop nor a fail rule; never raises."""
    kept = F.lit(True)
    for rule in [r for r in rules if r.action != "warn"]:
        kept = kept & rule.holds()
    return kept


def keep_condition(rules: tuple[Rule, ...]) -> Column:
    """One CASE: raise on the first failing ``fail`` rule, else keep rows passing every ``drop`` rule.

    Fail and drop live in one expression inside the filter so neither can be
    pruned away and their order is fixed.
    """
    cond: Column | None = None
    for rule in [r for r in rules if r.action == "fail"]:
        branch_test = ~rule.holds()
        branch_value = F.raise_error(F.lit(failure_message(rule))).cast("boolean")
        cond = F.when(branch_test, branch_value) if cond is None else cond.when(branch_test, branch_value)
    keep = F.lit(True)
    for rule in [r for r in rules if r.action == "drop"]:
        keep = keep & rule.holds()
    return keep if cond is None else cond.otherwise(keep)


def enforce(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Apply drop and fail rules; warn rules keep their rows."""
    return df.where(keep_condition(rules))


def rule_metrics(rules: tuple[Rule, ...]) -> list[Column]:
    """Aggregates ``<rule>_passed`` and ``<rule>_failed`` for each rule."""
    out: list[Column] = []
    for rule in rules:
        ok = rule.holds()
        out.append(F.count_if(ok).alias(f"{rule.name}_passed"))
        out.append(F.count_if(~ok).alias(f"{rule.name}_failed"))
    return out


def quality_report(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per rule: ``rule, action, passed, failed``, from one aggregation pass."""
    wide = df.agg(*rule_metrics(rules))
    rows = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"{r.name}_passed").alias("passed"),
            F.col(f"{r.name}_failed").alias("failed"),
        )
        for r in rules
    ]
    return wide.select(F.inline(F.array(*rows)))
