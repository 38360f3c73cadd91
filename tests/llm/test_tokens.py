"""Test that encoding, packing and token files round-trip exactly against the reference tokenizer."""

import random
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from surveystar.llm.batches import PieceCache, iter_chunks
from surveystar.llm.packing import assemble_sequences, pack_documents
from surveystar.llm.token_files import SequenceReader, read_documents, write_token_files
from surveystar.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.helpers import assert_same_rows, executed_plan, as_tuples, settings
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents

EOS_TOKEN_ID = 1
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


def encode_texts(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_ID_DTYPE).tolist()


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


@pytest.fixture
def two_words(tmp_path):
    """Return the path to a tokenizer with a token that contains a space and whose ID exceeds 16 bits."""
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("/", "removed")
    tokenizer.save(str(tmp_path / "two_words.json"))
    return tmp_path / "two_words.json"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_dir, name):
    rng = random.Random(0)
    fragments = [
        *"aZé1日😀.,;:!?#-('\n\t\r\x1c\x85\u00a0\u2003\u3000\u1680\u0301",
        *" " * 8,
        "'s",
        "'re",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5_000)),
    ]
    texts += [
        " " + "".join(map(chr, rng.choices(range(0x41, 0x590), k=3)))
        for _ in range(5_000)
    ]
    encoder = Encoder(tokenizer_dir / name, EOS_TOKEN_ID)
    actual = [
        unpack_token_ids(ids)
        for chunk in iter_chunks(pa.array(texts), 20_000)
        for ids in encoder(chunk).to_pylist()
    ]
    assert encoder._cuts_at_words and actual == encode_texts(
        tokenizer_dir / name, texts
    )


def test_cache_stays_correct_and_bounded_on_overflow():
    cache = PieceCache(
        lambda pieces: pa.array([piece.upper() for piece in pieces], pa.large_binary()),
        max_bytes=200,
    )
    for start in range(0, 90, 10):
        texts = [f"w{start} common w{n}" for n in range(start, start + 20)]
        assert cache.apply(pa.array(texts), lambda data: data == 32).to_pylist() == [
            t.upper().encode() for t in texts
        ]
        assert len(cache._pieces) < 20


@pytest.mark.parametrize(
    ("length", "tasks_fail"), [(7, False), (2048, False), (2048, True)]
)
def test_packed_segments_fill_sequences_and_reconstruct_documents(
    spark, vocabulary, length, tasks_fail
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task is lost after its last row")

    docs = documents(spark, EDGE_CASE_ROWS)
    with settings(spark, SMALL_BATCHES):
        packed_df = pack_documents(
            docs.mapInArrow(fail_first_attempt, docs.schema) if tasks_fail else docs,
            Encoder(vocabulary, EOS_TOKEN_ID),
            length,
        )
    assert "Exchange" not in executed_plan(packed_df)

    global_offset, reconstructed = 0, []
    for segment in (
        packed_df.toArrow()
        .sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        .to_pylist()
    ):
        assert (segment["sequence_id"], segment["offset"]) == divmod(
            global_offset, length
        )
        assert (
            0
            < segment["length"]
            == len(unpack_token_ids(segment["ids"]))
            <= length - segment["offset"]
        )
        if segment["start"] == 0:
            reconstructed.append((segment["doc_id"], segment["doc_tokens"], []))
        assert (segment["doc_id"], segment["start"]) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_token_ids(segment["ids"]))
        global_offset += segment["length"]
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert_same_rows(
        reconstructed,
        [
            (doc_id, len(ids), ids)
            for doc_id, ids in zip(doc_ids, encode_texts(vocabulary, texts))
        ],
    )


@pytest.mark.parametrize(
    ("length", "last"),
    [(6, [70_000, EOS_TOKEN_ID]), (5, [70_000, 70_000, EOS_TOKEN_ID, 9, 9])],
)
def test_last_sequence_is_padded_unless_token_count_is_power_of_two(
    spark, two_words, length, last
):
    docs = documents(spark, [(7, "a b/x/a b"), (8, "a b/a b/a b")], partitions=1)
    full_sequence, last_sequence = sorted(
        assemble_sequences(
            pack_documents(docs, Encoder(two_words, EOS_TOKEN_ID), length),
            length,
            pad_id=9,
        ).collect()
    )
    assert (
        unpack_token_ids(full_sequence.ids)
        == [70_000, 0, 70_000, EOS_TOKEN_ID, 70_000, 70_000][:length]
    )
    assert as_tuples(full_sequence.boundaries) == [(0, 7, 0, 4), (4, 8, 0, length - 4)]
    assert (last_sequence.n_tokens, unpack_token_ids(last_sequence.ids)) == (
        8 - length,
        last,
    )


def test_token_files_round_trip_documents_and_sequences(
    spark, at_scale, vocabulary, tmp_path
):
    output_dir = str(tmp_path / "token files")
    with settings(spark, SMALL_BATCHES):
        write_token_files(
            documents(spark, reversed(EDGE_CASE_ROWS)),
            Encoder(vocabulary, EOS_TOKEN_ID),
            output_dir,
            length=16,
        )
    (tmp_path / "token files" / "shard-000000-of-a-lost-task.arrows").write_bytes(
        b"cut off"
    )

    doc_ids, texts = zip(
        *sorted(EDGE_CASE_ROWS, key=lambda row: -1 if row[0] is None else row[0])
    )
    expected_ids = encode_texts(vocabulary, texts)
    actual = [
        (*row[:3], unpack_token_ids(row[3]))
        for row in as_tuples(read_documents(spark, output_dir))
    ]
    assert_same_rows(
        actual,
        list(
            zip(
                doc_ids,
                accumulate(map(len, expected_ids), initial=0),
                map(len, expected_ids),
                expected_ids,
            )
        ),
    )

    reader = SequenceReader(output_dir)
    allocated_before = pa.total_allocated_bytes()
    sequences = list(reader)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in sequences} == {
        (16, 16, pa.uint16())
    }
    assert list(
        chain(*(ids.filter(mask).to_pylist() for ids, mask in sequences))
    ) == list(chain(*expected_ids))


def test_ids_over_16_bits_round_trip_and_completed_output_is_not_overwritten(
    spark, two_words, tmp_path
):
    docs = documents(spark, [(n, "a b/a b/x") for n in range(8)])
    encoder = Encoder(two_words, EOS_TOKEN_ID)
    write_token_files(docs, encoder, str(tmp_path), length=4)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs.limit(1), encoder, str(tmp_path))
    actual = [
        (*row[:3], unpack_token_ids(row[3]))
        for row in as_tuples(read_documents(spark, str(tmp_path)))
    ]
    assert sorted(actual) == [
        (n, 4 * n, 4, [70_000, 70_000, 0, EOS_TOKEN_ID]) for n in range(8)
    ]
