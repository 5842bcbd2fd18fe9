"""Synthetic text generators and pure-Python reference implementations for testing the text operators."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: random.Random, num_words, letters="abcdefghilmnoprstu"):
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(rng, num_words, letters="abcdefghilmnoprstu"):
    return " ".join(random_words(rng, num_words, letters))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_words(rng, 1)[0]
    return " ".join(words)


def split(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_shingles(sequence, width=5):
    return (
        {
            tuple(sequence[n : n + width])
            for n in range(max(len(sequence) - width + 1, 1))
        }
        if sequence
        else set()
    )


def shingles(text):
    return make_shingles(split((text or "").translate(_LOWER)))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
