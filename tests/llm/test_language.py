"""Test hyperdimensional language profiles against a reference implementation and on held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveystar.llm import language
from surveystar.llm.corpus import read_corpus
from surveystar.llm.language import LanguageProfiles, identify_languages
from surveystar.llm.queries import predicted_languages
from tests.helpers import assert_same_rows, frame, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, random_prose

DIMENSIONS = 512
EXAMPLES = [
    (lang, random_prose(200, seed, lang)) for lang in SYLLABLES for seed in range(5)
]


def profile(text):
    code_points = [
        0,
        *(ord(character) * character.isalpha() for character in text.lower()),
        0,
    ]
    vector = np.zeros(DIMENSIONS)
    for trigram, count in Counter(
        zip(code_points, code_points[1:], code_points[2:])
    ).items():
        rotated = [
            np.roll(language._letter_vector(code_point, DIMENSIONS), 2 - i)
            for i, code_point in enumerate(trigram)
        ]
        vector += bool(trigram[1]) * count.bit_length() * np.prod(rotated, axis=0)
    return vector


def closest(text, prototypes):
    if not any(map(str.isalpha, text)):
        return "und", 0.0
    vector = profile(text)
    similarities = {
        lang: vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype)
        for lang, prototype in prototypes.items()
    }
    return max(similarities, key=similarities.get), float(
        max(*similarities.values(), 0)
    )


def test_predictions_match_reference_implementation(spark):
    invalid_examples = [(None, random_prose(50)), ("en", None), ("digits", "123")]
    profiles = LanguageProfiles.fit(
        frame(spark, "lang string, text string", EXAMPLES + invalid_examples),
        DIMENSIONS,
    )
    assert profiles.languages == ("de", "en", "ru")

    prototypes = {
        lang: sum(
            profile(text) for example_lang, text in EXAMPLES if example_lang == lang
        )
        for lang in SYLLABLES
    }
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, random_prose(4, n, lang))
            for lang in SYLLABLES
            for n in range(120)
        ),
    ]
    expected = [(doc_id, *closest(text or "", prototypes)) for doc_id, text in rows]
    assert_same_rows(identify_languages(documents(spark, rows), profiles), expected)


def test_long_text_is_not_truncated(spark):
    profiles = LanguageProfiles.fit(frame(spark, "lang string, text string", EXAMPLES))
    docs = documents(spark, [(0, "1 " * 400_000 + random_prose(20, lang="ru"))])
    assert identify_languages(docs, profiles).first()["lang_pred"] == "ru"


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0.0)), ([("b", "same"), ("a", "same")], ("a", 1.0))],
)
def test_handles_empty_training_set_and_ties(spark, examples, expected):
    profiles = LanguageProfiles.fit(frame(spark, "lang string, text string", examples))
    assert as_tuples(identify_languages(documents(spark, [(0, "same")]), profiles)) == [
        (0, *expected)
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = (
        predicted_languages(spark, sample_dir)
        .where("held_out")
        .join(read_corpus(spark, sample_dir), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
