"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

DOCUMENT = "doc_id long, text string, lang string, source string"

# Output and intermediate column names used by the operators, plus some that need quoting.
CLASHING_COLUMNS = (
    "key row fields new digest content size source_size score kept n_words shard slot index uri"
    " position entry cuts labels vertex count _metadata Probability a.b"
).split() + ["two words"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words that are unlikely to overlap with those from any other seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfgh", k=rng.randint(3, 12))) for _ in range(length)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, blank and very long texts, duplicate rows and ids."""
    passage = " ".join(generate_words(1, 80))
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "a\0b   \u0085 😀 字",
        "x" * 70_000,
        passage,
        passage,
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (3, "another text of the same id", None, None),
        (None, passage, "en", "books"),
        (None, None, None, None),
        (-(2**63), " ".join(generate_words(2, 90_000)), "fr", ""),
        (2**63 - 1, passage.upper(), None, "web"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs or full rows."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENT).coalesce(3)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def by_id(doc_id: int | None) -> tuple:
    """Return a sort key that puts null ids last."""
    return doc_id is None, doc_id or 0
