"""Test label parsing rules, including edge cases where the grammar gives surprising results."""

import pytest

from surveystar.functions.labels import (
    ExtractRule,
    KeywordRule,
    label_attributes,
    normalised_label_parts,
)
from surveystar.operators.keywords import tag_labels
from surveystar.sources.dataset import read_table
from surveystar.statements import load_statement
from tests.helpers import assert_matches_sql, assert_same_rows, frame

# Label, indicator, response, unit, gender and age. All labels are synthetic, including the malformed ones.
PARSING_CASES = [
    ("Account (% age 15+)", "Account ", "no response", "% age 15+", None, "all adults"),
    (
        "Account, female (% age 15+)",
        "Account, female ",
        "no response",
        "% age 15+",
        "female",
        "all adults",
    ),
    (
        "Saved money: yes, male (% age 15+)",
        "Saved money",
        "yes",
        "% age 15+",
        "male",
        "all adults",
    ),
    ("Own phone, in labor force", "Own phone", "no response", "", None, "all adults"),
    ("Nothing", "", "no response", "", None, "all adults"),
    (
        "Main source: not possible (x) (y)",
        "Main source",
        "not possible ",
        "x",
        None,
        "all adults",
    ),
    ("A, b)", "A", "no response", "", None, "all adults"),
    ("Ratio: (x)", "Ratio", " ", "x", None, "all adults"),
    ("(lead) tail (z)", "", "no response", "lead", None, "all adults"),
    ("A: b: c, d (e)", "A", "b: c", "e", None, "all adults"),
    (None, None, "no response", None, None, "all adults"),
    ("", "", "no response", "", None, "all adults"),
    ("  pad , young (q)", "  pad , young ", "no response", "q", None, "young"),
    ("A (b: c)", "A ", "c)", "b: c", None, "all adults"),
    ("Multi\nline (z)", "Multi\nline ", "no response", "z", None, "all adults"),
    ("trail:", "trail", "", "", None, "all adults"),
    (
        " , female, male (x)",
        " , female, male ",
        "no response",
        "x",
        "male",
        "all adults",
    ),
    (
        "A, males, older, young (a)",
        "A, males, older, young ",
        "no response",
        "a",
        "male",
        "young",
    ),
]


def labels(spark, *texts):
    return frame(spark, "series_name string", [(text,) for text in texts])


def test_default_rules_parse_known_labels(spark):
    parsed_df = labels(spark, *(row[0] for row in PARSING_CASES)).withColumns(
        label_attributes()
    )
    columns = [
        "indicator_name",
        "response_type_name",
        "measurement_description",
        "gender",
        "age_category",
    ]
    assert_same_rows(parsed_df.select("series_name", *columns), PARSING_CASES)


@pytest.mark.parametrize(
    ("attribute", "qualifiers", "values"),
    [
        ("age_category", ["young", "older", "Young"], ["young", "older", "all adults"]),
        ("gender", ["male", "female", "men"], ["male", "female", None]),
        (
            "income_level",
            ["income, poorest 40%", "income, richest 60%", "poorest 40%"],
            ["poorest 40%", "richest 60%", None],
        ),
        ("geography", ["rural", "urban", "peri-urban"], ["rural", "urban", None]),
        (
            "employment_status",
            ["in labor force", "out of labor force", "in labour force"],
            ["in labor force", "out of labor force", None],
        ),
        (
            "education_level",
            [
                "primary education or less",
                "secondary education or more",
                "primary education",
            ],
            ["primary education or less", "secondary education or more", None],
        ),
    ],
)
def test_each_attribute_matches_only_its_two_keywords(
    spark, attribute, qualifiers, values
):
    texts = [f"Saves, {qualifier} (%)" for qualifier in qualifiers]
    parsed_df = labels(spark, *texts).withColumns(label_attributes())
    assert_same_rows(parsed_df.select("series_name", attribute), zip(texts, values))


def test_supports_custom_rules(spark):
    rules = [
        ExtractRule("code", r"\[(\w+)\]", only_with="[", otherwise="none"),
        KeywordRule(
            "channel", {"by phone": "mobile", "by": "other"}, otherwise="unstated"
        ),
    ]
    parsed_df = labels(
        spark, "Pays by phone [P1]", "Pays by post [?]", "Saves"
    ).withColumns(label_attributes(rules=rules))
    assert_same_rows(
        parsed_df.drop("series_name"),
        [("P1", "mobile"), ("", "other"), ("none", "unstated")],
    )


def test_normalisation_maps_question_variants_to_one_indicator(spark):
    texts = [
        "Pays tolls, male, rural (x)",
        " Pays\xa0 tolls (x)",
        "Pays tolls, males ( )",
        ", male: yes ()",
    ]
    expected = [
        ("Pays tolls", "no response", "x"),
        ("Pays tolls", "no response", "x"),
        ("Pays tolls, males", "no response", None),
        (None, "yes", None),
    ]
    assert_same_rows(
        labels(spark, *texts).withColumns(normalised_label_parts()).drop("series_name"),
        expected,
    )


def test_rule_tables_above_compile_limit_produce_same_tags(spark, data_dir):
    panel_df = read_table(spark, data_dir, "panel_rows")
    rules_df = read_table(spark, data_dir, "label_rules")
    assert_matches_sql(
        tag_labels(panel_df, rules_df, max_compiled=3),
        data_dir,
        load_statement("operators/apply_label_rules"),
    )
