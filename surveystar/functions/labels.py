"""Rules that extract attributes from a series label.

A well-formed label has the format ``question[: response][, qualifier ...] (unit)``. Rules are
declarative and each compiles to one column, so callers can replace or extend :data:`DEFAULT_RULES`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveystar.functions.values import as_column


@dataclass(frozen=True)
class ExtractRule:
    """Extract group 1 of the first match of ``pattern``, or an empty string if there is no match.

    If ``only_with`` is set, labels that don't contain that substring get ``otherwise`` instead.
    """

    name: str
    pattern: str
    only_with: str | None = None
    otherwise: str | None = None

    def apply(self, label: Column | str) -> Column:
        extracted = F.regexp_extract(label, self.pattern, 1)
        if self.only_with is None:
            return extracted
        return F.when(as_column(label).contains(self.only_with), extracted).otherwise(
            self.otherwise
        )


@dataclass(frozen=True)
class KeywordRule:
    """Map a label to the value of the first key in ``phrases`` that it contains, defaulting to ``otherwise``."""

    name: str
    phrases: Mapping[str, str]
    otherwise: str | None = None

    def apply(self, label: Column | str) -> Column:
        label = as_column(label)
        matches = [
            F.when(label.contains(phrase), value)
            for phrase, value in self.phrases.items()
        ]
        return F.coalesce(*matches, F.lit(self.otherwise).cast("string"))


@dataclass(frozen=True)
class NormaliseRule:
    """Normalise the label's whitespace, apply ``rule`` and trim the result.

    If ``drop_qualifiers`` is set, trailing qualifier phrases are also removed from the result.
    """

    rule: ExtractRule
    drop_qualifiers: bool = False

    @property
    def name(self) -> str:
        return self.rule.name

    def apply(self, label: Column | str) -> Column:
        # The pattern skips single plain spaces, so most labels need no replacement.
        text = F.trim(
            self.rule.apply(
                F.regexp_replace(label, r"[\s\xA0](?:[\s\xA0]++|(?<! ))", " ")
            )
        )
        return strip_trailing_qualifiers(text) if self.drop_qualifiers else text


Rule = ExtractRule | KeywordRule | NormaliseRule

# The label grammar: patterns for the three free-text parts, and the qualifier phrases that
# set the six demographic attributes. Matching is case-sensitive and values are not trimmed.
INDICATOR = ExtractRule("indicator_name", r"^([^:()]+)(?::|\s*\(|\s*,)")
RESPONSE = ExtractRule(
    "response_type_name", r":\s*([^,(]+)", only_with=":", otherwise="no response"
)
UNIT = ExtractRule("measurement_description", r"\((.*?)\)")
DEMOGRAPHIC_RULES = (
    KeywordRule(
        "age_category", {", young": "young", ", older": "older"}, otherwise="all adults"
    ),
    KeywordRule("gender", {", male": "male", ", female": "female"}),
    KeywordRule(
        "income_level",
        {
            ", income, poorest 40%": "poorest 40%",
            ", income, richest 60%": "richest 60%",
        },
    ),
    KeywordRule("geography", {", rural": "rural", ", urban": "urban"}),
    KeywordRule(
        "employment_status",
        {
            ", in labor force": "in labor force",
            ", out of labor force": "out of labor force",
        },
    ),
    KeywordRule(
        "education_level",
        {
            ", primary education or less": "primary education or less",
            ", secondary education or more": "secondary education or more",
        },
    ),
)

DEFAULT_RULES: tuple[Rule, ...] = (INDICATOR, RESPONSE, *DEMOGRAPHIC_RULES, UNIT)

# Rules that map a question to the same indicator across all subgroups it is reported for.
NORMALISED_PART_RULES = (
    NormaliseRule(INDICATOR, drop_qualifiers=True),
    NormaliseRule(RESPONSE),
    NormaliseRule(UNIT),
)
NORMALISED_RULES: tuple[Rule, ...] = (*NORMALISED_PART_RULES, *DEMOGRAPHIC_RULES)

QUALIFIER_PHRASES = tuple(
    phrase for rule in DEMOGRAPHIC_RULES for phrase in rule.phrases
)


def label_attributes(
    label: Column | str = "series_name", rules: Sequence[Rule] = DEFAULT_RULES
) -> dict[str, Column]:
    """Build one column per rule, for use with ``DataFrame.withColumns``."""
    return {rule.name: rule.apply(label) for rule in rules}


def normalised_label_parts(label: Column | str = "series_name") -> dict[str, Column]:
    """Extract indicator, response and unit with :data:`NORMALISED_PART_RULES`. Empty strings become null."""
    return {
        rule.name: F.nullif(rule.apply(label), F.lit(""))
        for rule in NORMALISED_PART_RULES
    }


def strip_trailing_qualifiers(text: Column) -> Column:
    """Remove all trailing qualifier phrases, and the spaces before them, from already trimmed ``text``."""
    # Matching the reversed text from its start takes one pass. A pattern anchored at the end
    # would restart at every qualifier, which is quadratic in the number of qualifiers.
    reversed_pattern = "|".join(re.escape(phrase[::-1]) for phrase in QUALIFIER_PHRASES)
    return F.reverse(
        F.regexp_replace(F.reverse(text), f"^(?:(?:{reversed_pattern}) *+)++", "")
    )


def is_percentage_label(label: Column | str = "series_name") -> Column:
    """Return true for labels whose unit is a percentage."""
    return as_column(label).contains("(%")


def is_percentage_unit(unit: Column | str = UNIT.name) -> Column:
    """Return true for percentage units."""
    return as_column(unit).startswith("%")


def may_have_qualifier(label: Column | str = "series_name") -> Column:
    """Return a cheap prefilter that skips the per-phrase search for most labels without a qualifier."""
    return as_column(label).contains(commonprefix(QUALIFIER_PHRASES))


def subgroup_sides(label: Column | str = "series_name") -> Column:
    """Return a label's subgroup splits as an array with one struct or null per demographic attribute.

    ``side`` is 1 for the attribute's first phrase and 2 for its second. ``base_label`` is the
    label without the first occurrence of that phrase, so both sides of a split share it.
    """
    label = as_column(label)

    def build_side(rule: KeywordRule, side: int, phrase: str) -> Column:
        base_label = F.overlay(label, F.lit(""), F.instr(label, phrase), len(phrase))
        fields = F.lit(rule.name).alias("attribute_name"), F.lit(side).alias("side")
        return F.when(
            label.contains(phrase), F.struct(base_label.alias("base_label"), *fields)
        )

    sides = [
        F.coalesce(
            *(
                build_side(rule, side, phrase)
                for side, phrase in enumerate(rule.phrases, 1)
            )
        )
        for rule in DEMOGRAPHIC_RULES
    ]
    return F.array(*sides)
