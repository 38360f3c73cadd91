"""Human-readable quality rules, learnt as a decision list.

The list is fitted by sequential covering with reduced-error pruning (Cohen, "Fast Effective Rule
Induction", 1995) and compiles to a single ``CASE`` expression. Applying it takes one scan, with no
shuffle and no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import all_of
from surveystar.llm.corpus import MAX_EXAMPLES, labelled_sample, sanitise_text
from surveystar.llm.expressions import expand_struct, let
from surveystar.llm.text_statistics import RATIOS, all_ratios, ratio, text_counts

# Thresholds for the base rules, which are applied before any learnt rule.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_EXAMPLE_DTYPE = np.dtype([*((name, float) for name in RATIOS), ("is_junk", bool)])


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on one text ratio."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the predicate on a NumPy array or a Spark column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects texts matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the examples this rule rejects."""
        return np.all(
            [
                condition.holds(examples[condition.ratio])
                for condition in self.conditions
            ],
            axis=0,
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A text is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, counts: Column) -> Column:
        """Return the description of the first rule matching a struct of text counts, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                all_of(
                    cond.holds(ratio(counts, cond.ratio)) for cond in rule.conditions
                ),
                str(rule),
            )
        return case_expr

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the text counts plus ``base_failed``, ``failed_rule`` and ``kept``."""

        def apply_rules(counts: Column) -> Column:
            n_words = counts["n_words"]
            n_repeated = counts["n_repeat_words"]
            base_failed = (n_words < MIN_WORDS) | (
                100 * n_repeated > MAX_REPEATED_PERCENT * n_words
            )
            failed_rule = F.when(~base_failed, self.first_match(counts))
            result = counts.withField("base_failed", base_failed).withField(
                "failed_rule", failed_rule
            )
            return result.withField("kept", ~base_failed & failed_rule.isNull())

        return let(text_counts(sanitise_text(text)), apply_rules)


def assess_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``doc_id``, the text counts and the verdict of every row, repeated rows and null ids included.

    ``base_failed`` marks a text of under 50 words, such as an empty one, or with over half its
    words in repeated windows. Of the others, ``failed_rule`` names the rule that rejects them.
    """
    return docs.select("doc_id", expand_struct(rules.assess()))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`assess_documents` marks as ``kept``, unchanged."""
    return docs.where(rules.assess()["kept"])


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_support: int = 2,
) -> DecisionList:
    """Fit a decision list that predicts ``labels.quality`` (0 or 1) for documents passing the base rules.

    Spark computes the text ratios of at most ``max_examples`` labelled documents, and the list is
    fitted on the driver. Each rule must reject at least ``min_support`` more junk texts than good ones.
    If either class has no examples, the list is empty and keeps everything.
    """
    features = let(
        DecisionList().assess(),
        lambda counts: F.when(~counts["base_failed"], all_ratios(counts)),
    )
    sample_rows = (
        labelled_sample(docs, labels, "quality", max_examples)
        .select(features, "label")
        .collect()
    )
    examples = [(*ratios, not is_good) for ratios, is_good in sample_rows if ratios]
    return DecisionList(
        tuple(
            _sequential_covering(
                np.array(sorted(examples), _EXAMPLE_DTYPE), min_support
            )
        )
    )


def _sequential_covering(examples: np.ndarray, min_support: int) -> Iterator[Rule]:
    """Repeatedly grow a rule on two thirds of each class, prune it on the rest and drop the examples it covers."""
    examples = np.random.default_rng(0).permutation(examples)
    examples = examples[np.argsort(~examples["is_junk"], kind="stable")]
    while True:
        is_holdout = np.arange(len(examples)) % 3 == 2
        conditions = _grow_rule(examples[~is_holdout])
        if not conditions:
            return
        rule = _prune_rule(conditions, examples[is_holdout])
        covered = rule.covers(examples)
        if (
            _net_junk_count(examples[covered & is_holdout]) < 0
            or _net_junk_count(examples[covered]) < min_support
        ):
            return
        yield rule
        examples = examples[~covered]


def _grow_rule(examples: np.ndarray) -> list[Condition]:
    """Greedily add conditions until only junk is covered or no condition has a positive gain."""
    conditions = []
    while condition := _best_condition(examples):
        conditions.append(condition)
        examples = examples[condition.holds(examples[condition.ratio])]
    return conditions


def _best_condition(examples: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin between examples."""
    n_total = len(examples)
    n_junk = examples["is_junk"].sum()
    if n_junk in (0, n_total):
        return None
    best, best_score = None, (0.0, np.inf)
    for name in RATIOS:
        order = np.argsort(examples[name])
        values = examples[name][order]
        cum_junk = np.cumsum(examples["is_junk"][order])
        splits = np.flatnonzero(np.diff(values))
        if not splits.size:
            continue
        margins = np.diff(values)[splits] / np.ptp(values)
        coverage = {
            False: (cum_junk[splits], splits + 1),
            True: (n_junk - cum_junk[splits], n_total - splits - 1),
        }
        for above, (true_positives, n_covered) in coverage.items():
            gains = np.round(
                true_positives
                * np.log2(np.maximum(true_positives, 1) / n_covered * n_total / n_junk),
                9,
            )
            idx = np.lexsort((margins, gains))[-1]
            if (gains[idx], margins[idx]) > best_score:
                best_score = gains[idx], margins[idx]
                best = Condition(
                    name, above, float(values[splits[idx] : splits[idx] + 2].mean())
                )
    return best


def _prune_rule(conditions: list[Condition], examples: np.ndarray) -> Rule:
    """Keep the prefix of ``conditions`` that scores best on held-out examples, preferring the shortest on ties."""
    candidates = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return max(
        candidates, key=lambda rule: _net_junk_count(examples[rule.covers(examples)])
    )


def _net_junk_count(examples: np.ndarray) -> int:
    return 2 * int(examples["is_junk"].sum()) - len(examples)
