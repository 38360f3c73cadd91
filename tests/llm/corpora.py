"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from surveystar.llm.corpus import SCHEMAS
from tests.helpers import arrow_table, frame

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ou ing ly wh".split(),
    "de": "sch ung keit ein ach ber ge ü ö pf tz lich ver".split(),
    "ru": "ст но то на ен ов ни ра во ко при жи".split(),
}


def random_prose(num_words, seed=0, lang="en"):
    """Generate text from random words, with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "Three WORDS here",
    "a a a a",
    "12 345 6.7 ###",
    "same line\n\nsame line\n \n \nsame line \r\nsame line",
    "nul\x00byte no\u00a0break\u2003wide\u2028line\x85next  \u3000 end\x1fmark ",
    "😀 İstanbul ΣΑΣ straße ǅ e\u0301 \u0301x 日本語のテキスト \ufeff 😀",
    " it's  <|endoftext|> isn't,it?\n\n  Yes... $5 & <b>|</b> ",
    "z" * 3_000,
    random_prose(60, seed=1),
    random_prose(40_000, seed=2),
]

# Every edge-case text, plus a duplicate row and a row with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (13, EDGE_CASE_TEXTS[13]),
    (None, random_prose(70, seed=3)),
]

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row ids score kept n_words label fingerprint component_id start length offset part content origin host path"
    " passage dice secrets spans overlap closest assessed lang_pred word uses key mask _salt"
).split()


def documents(spark, rows, partitions=3):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    rows = list(rows)
    table = arrow_table("doc_id bigint, text string", rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(partitions)


def labels(spark, label_column, rows):
    return frame(spark, f"doc_id bigint, {label_column} int", rows)


def write_corpus(output_dir, **rows):
    """Write all corpus tables to ``output_dir``. Tables not in ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])), Path(output_dir, f"{name}.parquet")
        )
    return str(output_dir)
