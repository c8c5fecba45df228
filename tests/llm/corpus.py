"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "1234 5678 !!!",
    "İstanbul ΣΊΣΥΦΟΣ straße ǅ ﬁn e\u0301 \u0301x Å. É.",
    "no\u00a0break \u00a0\u2003 wide\u3000 space \x85 \x1c end\u2028\n",
    "it's   we'LL  'd 's.'t, don't!?\n\n\n  indented\r\nline \n",
    "a<|endoftext|>b  <|endoftext|> \n <|startoftext|>. <|ENDOFTEXT|> <|endoftext",
    "emoji 👩‍👩‍👧 🙂, 日本語のテキスト。 nul\x00byte",
    "x" * 3000,
    "same line\nsame line\n \n \nsame line\r\nsame line",
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row row_hash n_words n_hit spans kept votes fingerprint root count piece size length ids score held_out"
    " perplexity n_tokens rank origin content verdict host keys"
).split()


def generate_prose(
    rng: Random, num_words: int, syllables: str = "ka lo mi ren tu sa bel or"
) -> str:
    """Generate random sentences that mix invented words with English stop words."""
    syllable_list = syllables.split()
    stop_words = "the of and to in is that with".split()
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllable_list, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, a very long text, duplicate rows, duplicate IDs and boundary IDs."""
    rng = Random(1)
    duplicate_text = generate_prose(rng, 80)
    null_id_text = generate_prose(rng, 70)
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, generate_prose(rng, 30_000)),
        (2001, duplicate_text),
        (2001, duplicate_text),
        (2001, generate_prose(rng, 90)),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (-(2**63), generate_prose(rng, 60)),
        (2**63 - 1, generate_prose(rng, 60)),
    ]


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang), plus `CONFLICTING_COLUMNS`."""
    records = [
        dict(
            zip(
                DOCUMENTS_SCHEMA.names,
                (row[0], row[1], (*row, "en")[2], None, row[1] and len(row[1]) or 0),
            )
        )
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(num_partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
