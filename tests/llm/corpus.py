"""Small test corpora. All words, names and addresses are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = (
    "ba be bo da di du fe fo ka ki la lu ma mi no pa pe ra ri so ta tu ve zé ñu".split()
)
_WORDS = sorted(
    {
        "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 3))
        for seed in range(3000)
    }
)
_WORDS.sort(key=len)
_FREQUENCIES = [1 / (rank + 3) for rank in range(len(_WORDS))]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, _FREQUENCIES, k=num_words))


def documents(spark, texts):
    """Create a documents DataFrame from a ``{doc_id: text}`` dict or ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(doc_id, text, "web") for doc_id, text in pairs], DOCUMENTS_SCHEMA
    ).coalesce(3)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and Unicode texts, a long word, a duplicate row, and duplicate and null ids."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, generate_text(-4, 60_000)),
        (-5, "x" * 20_000),
        (-6, "Ünï\x0bCÖDÉ\u00a0電機 😀 \x00 İ"),
        (-7, generate_text(10_007, 80)),
        (-7, generate_text(10_007, 80)),
        (-8, generate_text(10_008, 80)),
        (-8, generate_text(10_009, 80)),
        (None, generate_text(10_010, 80)),
    ]


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "key", "_salt", "a.b"))
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
