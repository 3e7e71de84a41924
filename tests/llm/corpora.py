"""Small test corpora and helpers to build them. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from seqforge.session import ROWS_PER_SALT_KEY

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Force small inputs through the salted shuffle joins normally reserved for hot keys.
SALTED_JOIN_CONF = {ROWS_PER_SALT_KEY: 4, "spark.sql.autoBroadcastJoinThreshold": -1}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly".split(),
    "de": "en ch sch ein ung keit ber ver ge zu pf tz ö ü ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ж щ ы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n\x0b\x0c ",
    "x",
    "Two words",
    "1234 5678 !!! ???",
    "it's  I'LL don't,   'tis\n\n  a test.  \n",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>. <|ENDOFTEXT|>",
    "no  break  　 wide\u0085 next  line    x\x1c \x1f y",
    "é ́ ΟΔΟΣ İstanbul ǅ ﬁ ½ ²",
    "日本語のテキスト、句読点。 😀👍🏽 \U00011f02\U0001e6c0 𝒳",
    "nul\x00byte \x00 \x01\x02",
    "a a a a",
    "ab" * 3_000,
]


def generate_text(num_words, seed, lang="en", line_words=None):
    """Generate random pseudo-words, on a single line or with `line_words` words per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    step = line_words or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text, num_replacements, seed):
    """Replace `num_replacements` randomly chosen space-separated words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls in every column, unusual and very long texts, and duplicate rows and IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, "long", line_words=400),
        generate_text(80, "twice"),
    ]
    rows = [(1_000 + index, text, "en") for index, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (2_000, generate_text(70, "first of an id"), None),
        (2_000, generate_text(70, "second of an id"), "en"),
        (None, generate_text(60, "no id"), "en"),
        (None, None, None),
        (-(2**63), generate_text(80, "twice"), "en"),
        (2**63 - 1, generate_text(90, "last", "de"), "de"),
    ]


def make_documents(spark, rows, num_partitions=2):
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    padded_rows = [(*row, "en")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in padded_rows], pa.int64()),
        "text": pa.array([row[1] for row in padded_rows], pa.string()),
        "lang": pa.array([row[2] for row in padded_rows], pa.string()),
        "source": pa.array([row[2] and "web" for row in padded_rows], pa.string()),
        "n_chars": pa.array(
            [len(row[1]) if row[1] else None for row in padded_rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns), SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(docs_df, *names):
    """Add string columns with the given names, plus one whose name needs quoting."""
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def read_table_rows(tables_dir, name="documents"):
    """Read a Parquet test table as a list of dictionaries."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def normalize_row_order(rows):
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
