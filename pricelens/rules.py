"""Rule sets that drive cleaning, classification and matching.

Rules live in a small table (``title_rules``: rule_id, rule_set, rank, pattern, label).
The table is read once, size-checked, and compiled into native column expressions; it
never joins against listing rows. Rule sets used:

* ``category``          substring -> device category, first match by rank wins
* ``brand``             substring -> canonical brand (English and Arabic forms)
* ``known_brand``       brand names, matched case-insensitively, returned as spelled
* ``translation``       Arabic -> English substring replacements, applied in rank order
* ``stop_word``         tokens dropped from title token sets
* ``rename``            search-feed column -> marketplace column
* ``price_token``       texts removed before a price is parsed
* ``non_device_marker`` columns whose presence marks a book or consumable
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import read_table

MAX_RULE_ROWS = 10_000


@dataclass(frozen=True)
class RuleBook:
    """Ordered rule lists keyed by rule set name."""

    sets: dict[str, tuple[tuple[str, str | None], ...]] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, rules: DataFrame, max_rows: int = MAX_RULE_ROWS) -> "RuleBook":
        """Compile a rules DataFrame; refuses tables larger than ``max_rows``."""
        rows = rules.select("rule_set", "rank", "rule_id", "pattern", "label").limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"rule table has more than {max_rows} rows; rules must stay small")
        ordered = sorted(rows, key=lambda r: (r["rule_set"], r["rank"], r["rule_id"]))
        sets: dict[str, list[tuple[str, str | None]]] = {}
        for r in ordered:
            sets.setdefault(r["rule_set"], []).append((r["pattern"], r["label"]))
        return cls({k: tuple(v) for k, v in sets.items()})

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RuleBook":
        return cls.from_frame(read_table(spark, base_dir, "title_rules"))

    def pairs(self, rule_set: str) -> list[tuple[str, str | None]]:
        return list(self.sets.get(rule_set, ()))

    def patterns(self, rule_set: str) -> list[str]:
        return [p for p, _ in self.sets.get(rule_set, ())]

    def mapping(self, rule_set: str) -> dict[str, str]:
        return {p: lbl for p, lbl in self.sets.get(rule_set, ()) if lbl is not None}
