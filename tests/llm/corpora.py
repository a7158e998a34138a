"""Small test corpora. All texts are synthetic."""

import functools
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placegauge.llm.tokenizing import resolve_tokenizer_path
from placegauge.storage.tables import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row blob key serial draw rank length start ids score kept rule counts class node place cell flagged weight "
    "fingerprint _salt _slice a.b"
).split()


def generate_text(seed, num_words):
    """Generate synthetic text. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = "an er in on th re st ou en at ed ly ti ha wh es".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Apply random word substitutions, deletions and insertions to a text."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{seed}y{i}"], [], [words[pos], f"x{seed}y{i}"]]
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, generate_text(1, 60)),
    (5, generate_text(1, 60)),
    (5, generate_text(2, 60)),
    (6, generate_text(1, 60)),
    (None, generate_text(3, 40)),
    (None, None),
    (
        -7,
        "İzmir'de  ΟΔΟΣ, naïve é \xa0  日本語 🙂🙂 it's <|endoftext|> \x00\x1c x\r\n\r\n y ",
    ),
    (2**62, generate_text(4, 40_000)),
    (9, "a" * 20_000),
    (10, "same line here\n" * 50),
]


def documents(spark, rows, num_partitions=3):
    """Build a partitioned ``doc_id, text`` DataFrame with extra columns that collide with internal column names."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return df.select(
        "*",
        *extra_columns,
        F.expr("map('k', 1) AS tags"),
        F.expr("parse_json('[1]') AS details"),
    )


def sort_nulls_last(rows):
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


@functools.cache
def _load_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text):
    """Return the token IDs from encoding the whole text in a single ``tokenizers`` call."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids
