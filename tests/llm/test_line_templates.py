"""Tests for boilerplate line removal. All names, addresses and notices here are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from closebook.llm import queries
from closebook.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.rows import read_rows

NOTICE = "All rights are reserved by the publisher."


def reference_clean_texts(texts, min_documents=5, keep_first=False):
    """Apply the ``drop_recurring_lines`` rules line by line in pure Python, as a reference implementation."""

    def mask_variables(line):
        return tuple(
            None if re.search(rb"[\d@/=]", word) else word
            for word in line.encode().split()
        )

    def get_template(line):
        return (
            templates.get(pattern, pattern)
            if any(pattern := mask_variables(line))
            else tuple(line.encode().split())
        )

    pattern_counts = Counter(
        pattern
        for text in texts.values()
        for line in text.split("\n")
        if sum(map(bool, pattern := mask_variables(line))) >= 4
    )
    slot_counts = Counter()
    for pattern, line_count in pattern_counts.items():
        slot_counts.update(
            {
                (len(pattern), pattern[:2], *slot): line_count
                for slot in enumerate(pattern)
            }
        )
    candidate_templates = defaultdict(dict)
    for pattern in pattern_counts:
        counts = [
            slot_counts[len(pattern), pattern[:2], position, word] if word else 0
            for position, word in enumerate(pattern)
        ]
        support = sorted(counts)[-max(4, math.ceil(0.6 * sum(map(bool, pattern))))]
        template = tuple(
            word if 2 * count > support else None
            for word, count in zip(pattern, counts)
        )
        if template != pattern and support >= min_documents:
            candidate_templates[template][pattern] = support
    templates = {pattern: pattern for pattern in pattern_counts}
    for template, supports in candidate_templates.items():
        if 2 * sum(pattern_counts[pattern] for pattern in supports) >= max(
            supports.values()
        ):
            templates |= dict.fromkeys(supports, template)
    doc_freq = Counter(
        line_template
        for text in texts.values()
        for line_template in set(map(get_template, text.split("\n")))
        if line_template
    )
    first_doc_ids = {
        get_template(line): doc_id
        for doc_id in sorted(texts, reverse=True)
        for line in texts[doc_id].split("\n")
    }

    def should_keep(line, doc_id):
        return (
            doc_freq[template := get_template(line)] < min_documents
            or keep_first
            and first_doc_ids[template] == doc_id
        )

    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if should_keep(line, doc_id)
        )
        for doc_id, text in texts.items()
    }


def test_sample_corpus_matches_reference_implementation(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    cleaned_texts = dict(
        values(queries.without_recurring_lines(spark, sample_dir), "doc_id", "text")
    )
    assert cleaned_texts == reference_clean_texts(texts, keep_first=True) != texts


@pytest.mark.parametrize("task_tokens", [1_000_000, 300])
def test_drops_templated_lines_and_keeps_prose_regardless_of_leaf_partitioning(
    spark, many_partitions, task_tokens
):
    rng, texts, bodies = random.Random(1), {}, {}
    for doc_id in range(150):
        name = "".join(rng.sample("abcdefghijk", 6))
        topic = rng.choice(["Food", "Sport", "Travel", "Art"])
        bodies[doc_id] = (
            f"Posted by {generate_text(doc_id, 7)}\n\n{generate_text(500 + doc_id, 30)}"
        )
        byline = f"Posted by {name} under {topic} on {doc_id}.5. at noon"
        texts[doc_id] = (
            f"{byline}\n{bodies[doc_id]}\nYes.\n  Write to {name}@mail.example for help\r"
        )
    cleaned_df = drop_recurring_lines(
        documents(spark, texts), tree=TemplateTreeConfig(task_tokens=task_tokens)
    )
    templates = [
        "Posted by <*> under <*> on <*> at noon",
        "Yes.",
        "Write to <*> for help",
    ]
    assert values(cleaned_df) == [
        (doc_id, body, 6, 3, [0, 4, 5], templates) for doc_id, body in bodies.items()
    ]


def test_short_and_long_lines_use_same_document_frequency_threshold(spark):
    names = ["Ada", "Bo", "Cy", "Di", "Ed"]
    bodies = {
        doc_id: f"Thanks to {name}\n\n \t" + "\nQuite so." * (doc_id < 4)
        for doc_id, name in enumerate(names)
    }
    texts = {
        doc_id: f"Page {doc_id + 1} of 10\nAll rights reserved.\nCopyright {2020 + doc_id} Acme Inc.\nMenu\n{body}"
        for doc_id, body in bodies.items()
    }
    templates = [
        "Page <*> of <*>",
        "All rights reserved.",
        "Copyright <*> Acme Inc.",
        "Menu",
    ]
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert values(cleaned_df, "doc_id", "text", "templates") == [
        (doc_id, body, templates) for doc_id, body in bodies.items()
    ]


def test_drops_fully_masked_lines_only_when_repeated_verbatim(spark):
    bodies = {
        doc_id: f"{doc_id} 1.5 {7 * doc_id} 20\n{word}は2台あります。"
        for doc_id, word in enumerate("車机船琴鏡")
    }
    texts = {
        doc_id: f"{body}\nhttps://site.example/terms\n1 2 3 4 5"
        for doc_id, body in bodies.items()
    }
    templates = ["https://site.example/terms", "1 2 3 4 5"]
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert values(cleaned_df, "doc_id", "text", "templates") == [
        (doc_id, body, templates) for doc_id, body in bodies.items()
    ]


def test_threshold_counts_documents_and_keep_first_preserves_first_occurrence(spark):
    texts = {
        1: "this line is said again\n" * 9 + NOTICE,
        2: "this line is said again\n" + NOTICE,
        3: NOTICE,
    }
    cleaned_df = drop_recurring_lines(
        documents(spark, texts), min_documents=3, keep_first=True
    )
    assert values(cleaned_df, "doc_id", "text") == [
        (1, texts[1]),
        (2, "this line is said again"),
        (3, ""),
    ]


def test_handles_edge_case_rows(spark):
    texts_with_notice = [
        (doc_id, f"{NOTICE}\n{text}" if text else text)
        for doc_id, text in edge_case_texts()
    ]
    docs = with_conflicting_columns(
        documents(spark, texts_with_notice), "line", "lines", "dropped", "template"
    )
    cleaned_df = drop_recurring_lines(docs)
    assert values(cleaned_df, "doc_id", "text") == values(
        documents(spark, edge_case_texts()), "doc_id", "text"
    )
    assert values(
        cleaned_df.filter("doc_id >= -2"), "n_lines", "n_dropped", "templates"
    ) == [(0, 0, []), (1, 0, [])]


def test_handles_empty_input(spark):
    assert drop_recurring_lines(documents(spark, {})).collect() == []
