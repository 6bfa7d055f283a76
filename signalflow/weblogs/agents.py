"""Classify user-agent strings by browser and operating system using ordered substring rules."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from signalflow.plans.lookups import Lookup

# Output columns (family, major version) for each rule facet.
FACET_COLUMNS = {"browser": ("browser", "browser_major"), "os": ("os_name", "os_major")}
UNKNOWN_FAMILY = "Other"

MAX_INLINE_RULES = 200
_ANCHOR_LETTERS = 4


@dataclass(frozen=True)
class AgentRules:
    """User-agent matching rules with `rule_id`, `facet`, `marker` and `family_name` columns.

    The matching rule with the lowest ID takes precedence. Small rule sets are inlined into the
    query to avoid a join. Larger ones are joined to the distinct user agents on marker prefixes.
    """

    table: DataFrame
    inline: list[Row] | None

    @classmethod
    def build(cls, rules: DataFrame, max_inline: int = MAX_INLINE_RULES) -> Self:
        """Build a rule set from a DataFrame, inlining it if it has at most `max_inline` rows."""
        rules = rules.select("rule_id", "facet", "marker", "family_name")
        first_rows = rules.orderBy("rule_id").take(max_inline + 1)
        return cls(rules, first_rows if len(first_rows) <= max_inline else None)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the `FACET_COLUMNS` derived from `agent`. They are null when `agent` is null.

        The major version is the sequence of digits immediately following the matched marker.
        """
        agent = F.col("agent")
        columns = {}
        for facet, (family_col, version_col) in FACET_COLUMNS.items():
            rule = F.col(f"_{facet}")
            family_name = F.coalesce(rule["family_name"], F.lit(UNKNOWN_FAMILY))
            suffix = F.substr(
                agent, F.instr(agent, rule["marker"]) + F.length(rule["marker"])
            )
            columns[family_col] = F.when(agent.isNotNull(), family_name)
            columns[version_col] = F.regexp_substr(suffix, F.lit("^[0-9]+"))
        matched_df = (
            self._by_join(df) if self.inline is None else self._by_expression(df)
        )
        return matched_df.withColumns(columns).select(*df.columns, *columns)

    def _by_expression(self, df: DataFrame) -> DataFrame:
        def match_rule(rule: Row) -> Column:
            values = (
                F.lit(rule[name]).alias(name) for name in ("marker", "family_name")
            )
            return F.when(F.col("agent").contains(rule.marker), F.struct(*values))

        no_match = F.lit(None).cast("struct<marker string, family_name string>")
        best_matches = {
            f"_{facet}": F.coalesce(
                *(match_rule(r) for r in self.inline if r.facet == facet), no_match
            )
            for facet in FACET_COLUMNS
        }
        return df.withColumns(best_matches)

    def _by_join(self, df: DataFrame) -> DataFrame:
        rules_df = self.table.withColumn(
            "anchor", F.substring("marker", 1, _ANCHOR_LETTERS)
        )
        ngrams = [
            F.regexp_extract_all("agent", F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in range(1, _ANCHOR_LETTERS + 1)
        ]
        join_keys = F.array_distinct(F.concat(F.lit([""]), *ngrams))
        agents_df = (
            df.select("agent").distinct().withColumn("anchor", F.explode(join_keys))
        )
        rule = F.struct("rule_id", "marker", "family_name")
        best_matches_df = (
            Lookup.measured(rules_df)
            .join_onto(agents_df, ["anchor"], "inner")
            .filter(F.contains("agent", "marker"))
            .groupBy("agent")
            .agg(
                *(
                    F.min(F.when(F.col("facet") == f, rule)).alias(f"_{f}")
                    for f in FACET_COLUMNS
                )
            )
        )
        return Lookup.stored(best_matches_df).join_onto(df, ["agent"])
