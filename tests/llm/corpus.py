"""Small synthetic corpora and edge cases that every text operator must handle."""

import random

from tests.support import to_records

# Extra input columns whose names collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = (
    "key range row content run own shard tie data digest weight bands group hub root class_id kept "
    "keep_id score label statistics token_ids decoded size domain epoch draw budget number"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random sentences with very few repeated word n-grams."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [_word(rng) for _ in range(rng.randint(5, 14))]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words[:n_words])


def replace_words(text: str, positions, prefix: str = "changed") -> str:
    """Replace each word at ``positions`` with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_documents(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    extra_cols = [
        f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "dotted.name")
    ]
    return (
        spark.createDataFrame(rows, "doc_id long, text string")
        .repartition(n_partitions)
        .selectExpr("*", "string(null) AS lang", "string(null) AS source", *extra_cols)
    )


def index_by_id(df, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in to_records(df)}


def _word(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(["the", "of", "and", "to", "in"])
    n_syllables = rng.randint(1, 4)
    syllables = (
        rng.choice("bdklmnrst") + rng.choice("aeioué") for _ in range(n_syllables)
    )
    return "".join(syllables)
