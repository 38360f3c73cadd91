"""Test decoding against brute force, and toxicity scores on obfuscated and held-out texts. The insults are synthetic."""

import random
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from surveystar.llm import deobfuscation
from surveystar.llm.corpus import read_corpus
from surveystar.llm.deobfuscation import CharacterModel, Deobfuscator, deobfuscate_texts
from surveystar.llm.queries import toxicity_scores
from surveystar.llm.toxicity import ToxicityModel, score_toxicity
from tests.helpers import as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, random_prose

INSULTS = ["idiot", "loser", "stupid", "fool"]

OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "L0$3R!": "loser",
    "the s t u p i d. one": "the stupid one",
    "i.d.i.o.t": "idiot",
    "stuuuuupiiid": "stupid",
    "foooooool and f00l": "fool and fool",
    "l 0 s e r": "loser",
    "st*pid": "stupid",
    "ｉｄｉоt": "idiot",
    "good, on/the 2024 book": "good on the book",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    clean = [
        f"{random_prose(60, seed)} you and the good book on one" for seed in range(400)
    ]
    toxic = [
        f"{text} {' '.join(rng.sample(INSULTS, rng.randint(1, 2)))}"
        for text in clean[:120]
    ]
    rows = list(enumerate(toxic + clean[120:]))
    return ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, "toxic", [(n, int(n < 120)) for n in range(400)]),
    )


def test_model_counts_every_word_occurrence(model):
    assert model.characters._count("^book") == model.characters._count("ook ") == 400


def test_ngram_counts_have_no_collisions(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.sample("abcdefghijklmnopqrstuvwxy", 10)) for _ in range(40_000)
    ]
    char_model = CharacterModel.fit(documents(spark, [(0, " ".join(words))]))
    expected_counts = Counter(word[i : i + 5] for word in words for i in range(6))
    miscounted = sum(
        char_model._count(ngram) != count for ngram, count in expected_counts.items()
    )
    false_positives = sum(char_model._count(f"{word[:4]}z") > 0 for word in words)
    assert (miscounted, false_positives) == (0, 0)


def test_viterbi_finds_minimum_cost_path(model):
    def path_cost(path):
        return model.characters.advance("^", "".join(text for text, _ in path))[
            0
        ] + sum(cost for _, cost in path)

    rng = random.Random(0)
    for _ in range(60):
        chars = rng.choices("idot10 .$", k=6)
        lattice = [
            *(
                deobfuscation._run_candidates(c, min(len(list(run)), 3))
                for c, run in groupby(chars)
            ),
            ((" ", 0.0),),
        ]
        decoded = Deobfuscator(model.characters)._viterbi(lattice)
        paths = list(product(*lattice))
        decoded_cost = min(
            path_cost(path)
            for path in paths
            if "".join(text for text, _ in path) == decoded
        )
        assert decoded_cost == pytest.approx(min(map(path_cost, paths)))


def test_restores_obfuscated_text(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, enumerate([*OBFUSCATION_CASES, None, "123 !"])),
        model.characters,
    )
    assert [text for _, text in sorted(as_tuples(restored_df))] == [
        *OBFUSCATION_CASES.values(),
        "",
        "",
    ]


def test_collapses_doubled_letter_even_if_bigram_is_common(spark):
    # The misspellings and the words that make their doubled letters frequent are synthetic.
    corrections = {
        "traash": "trash",
        "worrthless": "worthless",
        "patthetic": "pathetic",
    }
    common_words = ["kraasen", "morrten", "matthus"]
    char_model = CharacterModel.fit(
        documents(spark, [(0, " ".join([*corrections.values(), *common_words] * 500))])
    )
    restored_df = deobfuscate_texts(
        documents(spark, enumerate([*corrections, *common_words])), char_model
    )
    assert [text for _, text in sorted(as_tuples(restored_df))] == [
        *corrections.values(),
        *common_words,
    ]


def test_restoring_plain_words_matches_full_lattice_decoding(model):
    rng = random.Random(0)
    deobfuscator = Deobfuscator(model.characters)
    words = [*INSULTS, *(word.strip(".,") for word in random_prose(200).split())]
    for _ in range(3_000):
        text = "".join(
            c * rng.choice([1] * 12 + [2, 2, 3, 5])
            for c in "".join(rng.sample(words, 2))
        )
        lattice = [
            *(
                deobfuscation._run_candidates(c, min(len(list(run)), 3))
                for c, run in groupby(text)
            ),
            ((" ", 0.0),),
        ]
        assert (
            deobfuscator._restore(text).strip()
            == deobfuscator._viterbi(lattice).strip()
        )


def test_flags_obfuscated_insult_at_end_of_long_text_but_not_edge_cases(spark, model):
    obfuscated = [
        (100 + n, f"{random_prose(3_000, 999)} {text}")
        for n, text in enumerate(list(OBFUSCATION_CASES)[:-1])
    ]
    scored = as_tuples(
        score_toxicity(documents(spark, EDGE_CASE_ROWS + obfuscated), model)
    )
    assert len(scored) == len(EDGE_CASE_ROWS) + len(obfuscated)
    for doc_id, score, predicted, cues in scored:
        assert 0 <= score <= 1 and predicted == (score >= 0.7) == bool(cues) == (
            doc_id in dict(obfuscated)
        )


def test_flags_insult_split_across_two_tokens(spark, model):
    split_insults = [
        f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    texts = [
        *split_insults,
        *(
            f"{random_prose(50, 999)} you {insult}, and the book"
            for insult in split_insults
        ),
    ]
    scored = sorted(
        as_tuples(score_toxicity(documents(spark, enumerate(texts)), model))
    )
    assert [
        text for text, (_, _, predicted, _) in zip(texts, scored) if not predicted
    ] == []


def test_adjacent_common_words_do_not_match_concatenated_cue(spark, model):
    lexicon_model = ToxicityModel(
        model.characters,
        {" goodbook ": 9.0, " andt": 9.0, f" {'z' * 3_000}q ": 9.0},
        0.0,
    )
    scored_df = score_toxicity(
        documents(spark, enumerate(["and the good book", "a goodbook"])), lexicon_model
    )
    assert sorted(as_tuples(scored_df.select("doc_id", "cues"))) == [
        (0, []),
        (1, ["goodbook"]),
    ]


@pytest.mark.parametrize(
    "edit", [lambda n: random_prose(3, 2_000 + n), str], ids=["words", "numbers"]
)
def test_fit_learns_insults_despite_near_duplicates_of_long_toxic_text(spark, edit):
    clean = [random_prose(60, seed) for seed in range(400)]
    toxic = [f"{text} {INSULTS[n % 4]}" for n, text in enumerate(clean[:80])]
    base_words = random_prose(8_000, 1_000).split()
    toxic += [
        " ".join([*base_words[:n], edit(n), *base_words[n:], "idiot"])
        for n in range(100)
    ]
    rows = list(enumerate(toxic + clean[80:]))
    labels_df = labels(spark, "toxic", [(n, int(n < len(toxic))) for n, _ in rows])
    fitted_model = ToxicityModel.fit(documents(spark, rows), labels_df)

    unseen_texts = [f"{random_prose(60, 999)} {word}" for word in [*INSULTS, "book"]]
    scored_df = score_toxicity(documents(spark, enumerate(unseen_texts)), fitted_model)
    assert [predicted for _, _, predicted, _ in sorted(as_tuples(scored_df))] == [
        1,
        1,
        1,
        1,
        0,
    ]
    assert fitted_model.background < 0.01


def test_toxic_examples_without_shared_words_yield_no_cues(spark):
    docs_df = documents(spark, enumerate(["idiot", "loser", "book"]))
    assert (
        ToxicityModel.fit(
            docs_df, labels(spark, "toxic", [(0, 1), (1, 1), (2, 0)])
        ).hazards
        == {}
    )


def test_scores_are_zero_without_toxic_examples(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = ToxicityModel.fit(docs_df, labels(spark, "toxic", [(1, 0), (2, None)]))
    assert {row[1:3] for row in as_tuples(score_toxicity(docs_df, model))} == {(0.0, 0)}


def test_predicts_held_out_labels(spark, large_sample_dir):
    # Exclude low-quality documents: they no longer contain the words their labels were based on.
    labels_df = read_corpus(spark, large_sample_dir, "labels").where("quality = 1")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
