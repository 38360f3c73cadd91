"""Theme extraction from indicator names, for browsing a large catalogue."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.labels import strip_trailing_qualifiers
from surveystar.functions.text import string_array_literal
from surveystar.operators.components import connected_components
from surveystar.operators.lineage import materialize, materialize_with_metrics
from surveystar.operators.lookup import lookup_join
from surveystar.operators.numbering import with_row_numbers
from surveystar.operators.top import top_n_per_group

_WORDS_PER_NAME = 3


def indicator_themes(indicators: DataFrame) -> DataFrame:
    """Add each indicator's ``theme_no`` (0 for the largest theme) and ``theme_name`` (the theme's top words).

    Words that are usually adjacent form a phrase, and a question's theme is its most informative
    phrase. Neither the vocabulary size nor the number of themes is fixed in advance. The result is
    deterministic and depends only on the indicator names.

    Demographic qualifiers are stripped, so all variants of a question share a theme and its weight
    doesn't depend on how many variants it has. The theme is null only for indicators that share no
    word with any other.
    """
    tokenized = indicators.withColumn(
        "words", _content_words("indicator_name")
    ).withColumn("question", _hash_id("words"))
    questions, metrics = materialize_with_metrics(
        tokenized.groupBy("question", "words").count(), count=F.count("*")
    )
    tokens = questions.select("question", "count", F.explode("words").alias("word"))
    word_counts = tokens.groupBy("word").agg(
        F.count("*").alias("questions"), F.sum("count").alias("indicators")
    )
    vocabulary = _with_phrases(
        materialize(word_counts.where(F.col("indicators") > 1).drop("indicators")),
        questions,
    )

    best_phrases = materialize(
        _best_phrases(
            lookup_join(tokens, vocabulary, ["word"], "inner"), metrics["count"]
        )
    )
    theme_sizes = (
        best_phrases.groupBy("phrase").count().join(_names(vocabulary), "phrase")
    )
    themes = with_row_numbers(
        theme_sizes, [F.desc("count"), "theme_name"], "theme_no", start=0
    )
    assignments = lookup_join(best_phrases, themes, ["phrase"]).select(
        "question", F.col("theme_no").cast("int"), "theme_name"
    )
    return lookup_join(
        tokenized.drop("words"), materialize(assignments), ["question"]
    ).drop("question")


def _content_words(text_col: str) -> Column:
    """Tokenize a question into distinct lowercase words, preserving order and removing English stop words."""
    words = F.regexp_extract_all(
        F.lower(strip_trailing_qualifiers(F.trim(text_col))),
        F.lit(r"(\p{L}[\p{L}\p{N}]+)"),
    )
    return F.array_except(
        words, string_array_literal(StopWordsRemover.loadDefaultStopWords("english"))
    )


def _hash_id(value: Column | str) -> Column:
    return F.xxhash64(value)


def _with_phrases(vocabulary: DataFrame, questions: DataFrame) -> DataFrame:
    """Add each word's ``phrase`` id. Two words share a phrase if their bigram is in most of each word's questions."""
    pairs = F.arrays_zip(
        F.col("words").alias("word"),
        F.slice("words", 2, F.size("words")).alias("following"),
    )
    bigrams = materialize(
        questions.select(F.inline(pairs)).dropna().groupBy("word", "following").count()
    )
    for word_col in ("word", "following"):
        joined = lookup_join(
            bigrams, vocabulary.toDF(word_col, "questions"), [word_col], "inner"
        )
        bigrams = joined.where(2 * F.col("count") > F.col("questions")).drop(
            "questions"
        )
    components = connected_components(
        bigrams.select(
            _hash_id("word").alias("node"), _hash_id("following").alias("other")
        )
    )
    labelled = vocabulary.withColumn("node", _hash_id("word")).join(
        components, "node", "left"
    )
    return materialize(
        labelled.select(
            "word", "questions", F.coalesce("component", "node").alias("phrase")
        )
    )


def _best_phrases(tokens: DataFrame, question_count: int) -> DataFrame:
    """Select each question's phrase with the highest total IDF, preferring phrases shared with other questions.

    The inverse document frequency (IDF) of a phrase's most common word is halved. Otherwise a single
    rare word, such as a proper name, would outscore the question's actual topic.
    """
    idf = F.rint(1e6 * F.log(question_count / F.col("questions"))).cast("long")
    scores = tokens.groupBy("question", "phrase").agg(
        (F.max("questions") > 1).alias("is_shared"),
        (2 * F.sum(idf) - F.min(idf)).alias("merit"),
    )
    return scores.groupBy("question").agg(
        F.max(F.struct("is_shared", "merit", "phrase"))["phrase"].alias("phrase")
    )


def _names(vocabulary: DataFrame) -> DataFrame:
    top_words = top_n_per_group(
        vocabulary, ["phrase"], [F.desc("questions"), "word"], _WORDS_PER_NAME, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("phrase").agg(
        F.array_join(sorted_words, " / ").alias("theme_name")
    )
