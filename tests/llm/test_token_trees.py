import random

import pytest
from tokenizers import Tokenizer

from closebook.llm import queries
from closebook.llm.token_trees import TokenTree, apply_edits, build_token_trees
from closebook.llm.tokenizing import PieceEncoder, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.rows import read_rows

VOCABULARY = get_tokenizer_path("byte_bpe_50k.json")
EDITS_SCHEMA = "doc_id long, sequence int, start int, length int, replacement string"
INSERTS = [
    "",
    " ",
    "  ",
    "\n",
    "\n\n ",
    "'s",
    "'",
    "9",
    "é",
    "\u0301",
    "😀",
    "\xa0",
    "\x1c",
    "!",
    generate_text(1, 3),
    generate_text(2, 90),
]


def count(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY, get_tokenizer_path("word_bpe_49k.json")]
)
def test_token_count_matches_tokenizer_after_each_random_edit(spark, vocabulary):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(vocabulary)
    piece_tokenizer = PieceEncoder(tokenizer.to_str()).tokenizer
    texts = {
        doc_id: "".join(rng.choices(INSERTS, k=4 * doc_id)) for doc_id in range(12)
    }
    for row in build_token_trees(documents(spark, texts), vocabulary).collect():
        tree = TokenTree(row.text, row.char_sums, row.token_sums)
        text = texts[row.doc_id]
        for _ in range(150):
            assert (tree.text, tree.char_sums[1], tree.n_tokens) == (
                text,
                len(text),
                count(tokenizer, text),
            )
            start = rng.randint(0, len(text))
            length = rng.choice([0, 0, 1, 2, 9, 200])
            replacement = rng.choice(INSERTS)
            tree.edit(start, length, replacement, piece_tokenizer)
            text = text[:start] + replacement + text[start + length :]
        sums = tree.token_sums
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_edge_case_documents_and_edits_across_two_batches_with_persisted_trees(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [*edge_case_texts(), (1, "one two three"), (2, "")]
    edit_rows = [
        (1, 1, 3, 1, None),
        (1, 2, -5, None, "A "),
        (1, 3, 99, 9, "!"),
        (1, 3, 99, 9, "!"),
        (1, 4, None, 2, "x"),
    ]
    edit_rows += [
        (None, 1, 0, 0, "x"),
        (77, 1, 0, 0, "x"),
        (-1, None, 0, 0, "new"),
        (-4, 1, 150_000, 3, " é "),
    ]
    edit_rows += [(2, sequence, 2 * sequence, 0, "a ") for sequence in range(300)]
    trees = build_token_trees(
        with_conflicting_columns(documents(spark, texts), "n_tokens", "start"),
        VOCABULARY,
    )
    first_edits = with_conflicting_columns(
        spark.createDataFrame(edit_rows, EDITS_SCHEMA), "text", "is_edit"
    )
    apply_edits(trees, first_edits, VOCABULARY).write.parquet(str(tmp_path / "trees"))

    stored_trees = spark.read.parquet(str(tmp_path / "trees"))
    assert sorted(row.tokens_before for row in stored_trees.collect()) == sorted(
        count(tokenizer, text or "") for _, text in texts
    )
    assert 0 < stored_trees.filter("doc_id = -4").first().reencoded_chars < 300
    assert stored_trees.filter("n_edits = 0 AND reencoded_chars > 0").isEmpty()

    second_edits = spark.createDataFrame(
        [(1, 1, 0, 2, ""), (-8, 1, 0, 9999, "gone")], EDITS_SCHEMA
    )
    rows = values(
        apply_edits(stored_trees, second_edits, VOCABULARY),
        "doc_id",
        "text",
        "n_tokens",
    )
    assert len(rows) == len(texts) and all(
        n_tokens == count(tokenizer, text) for _, text, n_tokens in rows
    )
    assert [text for doc_id, text, _ in rows if doc_id in (-8, -1, 1, 2)] == [
        "gone",
        "gone",
        "new",
        "onetwo three!!",
        "a " * 300,
    ]


def test_empty_documents_or_edits(spark):
    empty_trees, trees = (
        build_token_trees(documents(spark, texts), VOCABULARY)
        for texts in ({}, {1: "two words"})
    )
    assert (
        apply_edits(
            empty_trees,
            spark.createDataFrame([(1, 1, 0, 0, "x")], EDITS_SCHEMA),
            VOCABULARY,
        ).collect()
        == []
    )
    assert values(
        apply_edits(trees, spark.createDataFrame([], EDITS_SCHEMA), VOCABULARY),
        "n_tokens",
        "n_edits",
    ) == [(2, 0)]


def test_sample_corpus_token_counts_before_and_after_edits(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    edit_exprs = (
        "1 AS sequence",
        "length(text) div 2 AS start",
        "4 AS length",
        "'é 9' AS replacement",
    )
    edits = docs.selectExpr("doc_id", *edit_exprs)
    texts = sorted(
        (row["doc_id"], row["text"], len(row["text"]) // 2)
        for row in read_rows(sample_dir, "documents")
    )
    expected = [
        (
            doc_id,
            count(tokenizer, text),
            count(tokenizer, f"{text[:midpoint]}é 9{text[midpoint + 4 :]}"),
            1,
        )
        for doc_id, text, midpoint in texts
    ]
    assert (
        values(queries.edited_token_counts(docs, edits).drop("reencoded_chars"))
        == expected
    )
