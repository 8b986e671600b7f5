"""Small test corpora. All texts, addresses and numbers used by the tests in this folder are synthetic."""

import random
import re
import string

from tests.samples import make_df

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """variant row size words hash block name node score rank copies pos col place line key kept repeats
    stratum lot label tokens spans pattern salt count result_id""".split()
DOCUMENT_SCHEMA = ", ".join(
    [
        "doc_id bigint",
        "text string",
        "source string",
        *(f"{name} string" for name in COLLIDING_COLUMNS),
    ]
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenise(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))


def random_text(rng: random.Random, length: int, vocab_size: int = 3_000) -> str:
    """Generate `length` alphabetic words with a heavily skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return " ".join(
        "".join("aeioubdlmr"[int(digit)] for digit in str(word_id * 37))
        for word_id in word_ids
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows, and reused or extreme ids."""
    typical_text = random_text(random.Random(1), 30)
    long_text = random_text(random.Random(2), 40_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n",
        "É İ ǅ K 🌿 \x00",
        "é İ ǅ k 🌿 \x00",
        "x" * 70_000,
    ]
    return [
        *enumerate(
            [*texts, long_text, long_text.upper(), long_text + " end"], start=-20
        ),
        *[(-1, typical_text)] * 3,
        (-1, "another text under the same id"),
        (None, typical_text),
        (None, "a text without an id"),
        (None, None),
        (-(2**63), "one two"),
        (2**63 - 1, "One\tTWO"),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding all the colliding columns."""
    return make_df(
        spark,
        [(*row, None)[:3] + tuple(COLLIDING_COLUMNS) for row in rows],
        DOCUMENT_SCHEMA,
    ).repartition(3)
