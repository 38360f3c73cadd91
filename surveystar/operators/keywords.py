"""Tag labels using a user-maintained table of keyword rules.

A rule has a ``rule_id``, an ``attribute_name``, a ``priority``, a literal substring ``needle`` and an
``attribute_value``. When several rules for an attribute match a label, the one with the lowest
priority value is selected, with ties broken by the lowest id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join

# Up to this many rules are compiled into one expression; larger rule sets are joined.
MAX_COMPILED_RULES = 500

# Maximum length of the needle n-gram used as the join key, before the full substring check.
_ANCHOR_LENGTH = 8


def tag_labels(
    df: DataFrame, rules: DataFrame, max_compiled: int = MAX_COMPILED_RULES
) -> DataFrame:
    """Return the best matching rule per attribute for each distinct label in ``df``."""
    labels = df.select("series_name").dropna().distinct()
    rule_rows = rules.take(max_compiled + 1)
    if 0 < len(rule_rows) <= max_compiled:
        # Safe to broadcast: the rules table has at most max_compiled rows.
        tagged = _match_rules_by_expression(labels, rule_rows).join(
            F.broadcast(rules), "rule_id"
        )
    else:
        tagged = _match_rules_by_join(labels, rules)
    return tagged.select("series_name", "attribute_name", "rule_id", "attribute_value")


def _match_rules_by_expression(labels: DataFrame, rules: Sequence[Row]) -> DataFrame:
    match_exprs: dict[str, list[Column]] = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: (rule.priority, rule.rule_id)):
        is_match = F.col("series_name").contains(rule.needle)
        match_exprs[rule.attribute_name].append(
            F.when(is_match, F.lit(rule.rule_id).cast("long"))
        )
    best_rule_ids = F.array(*(F.coalesce(*exprs) for exprs in match_exprs.values()))
    return labels.withColumn("rule_id", F.explode(best_rule_ids)).dropna(
        subset="rule_id"
    )


def _match_rules_by_join(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Match labels to rules, using each needle's rarest n-gram (its anchor) as a join key to limit candidates."""

    def ngrams(column: str, length: int) -> Column:
        return F.regexp_extract_all(column, F.lit(f"(?s)(?=(.{{{length}}}))"))

    needle_ngrams = F.array_union(
        ngrams("needle", _ANCHOR_LENGTH),
        F.array(F.left("needle", F.lit(_ANCHOR_LENGTH))),
    )
    exploded = materialize(
        rules.select("needle").distinct().withColumn("anchor", F.explode(needle_ngrams))
    )
    with_counts = lookup_join(
        exploded, exploded.groupBy("anchor").count(), ["anchor"], "inner"
    )
    rarest = with_counts.groupBy("needle").agg(
        F.min(F.struct("count", "anchor"))["anchor"].alias("anchor")
    )
    anchored_rules = materialize(lookup_join(rules, rarest, ["needle"], "inner"))
    lengths = [
        length
        for (length,) in anchored_rules.select(F.length("anchor")).distinct().collect()
    ]

    label_ngrams = F.array_distinct(
        F.concat(*(ngrams("series_name", length) for length in lengths or [0]))
    )
    candidates = lookup_join(
        labels.withColumn("anchor", F.explode(label_ngrams)),
        anchored_rules,
        ["anchor"],
        "inner",
    )
    return (
        candidates.where(F.col("series_name").contains(F.col("needle")))
        .groupBy("series_name", "attribute_name")
        .agg(F.min(F.struct("priority", "rule_id", "attribute_value")).alias("winner"))
        .select("series_name", "attribute_name", "winner.*")
    )
