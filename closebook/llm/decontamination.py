"""Detect benchmark contamination in training documents using BM25 retrieval and question/answer overlap checks.

Benchmark items are indexed and every passage of every document is a query. Long items are indexed in sections of
at most 64 words. Passages are 128-word windows with a stride of 64, so a copied section is fully contained in one
of them. Each section's BM25 impacts are normalized to sum to 1, so one threshold works for short and long items.
A question or answer that can leak on its own is also indexed separately, so an exact copy scores 1 regardless of
the other part's weight. Words are lowercased alphanumeric tokens, so matching ignores case, punctuation and line
breaks.

The corpus is only scanned. The index is broadcast in shards of bounded size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from closebook.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    ranges,
    runs,
    text_chunks,
    text_slices,
    to_lists,
)
from closebook.llm.wand import BlockMaxIndex
from closebook.llm.words import WORD_PATTERN, find_terms
from closebook.operators.relational import union_all
from closebook.operators.skew import lookup_join
from closebook.scratch import materialize

_SECTION_WORDS = 64
_K1, _B = 1.2, 0.75
_TOKENIZED_ITEM_SCHEMA = (
    "item long, item_id long, question array<long>, answer array<long>"
)
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a retrieved item as leaked.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of length
    ``run_words`` that also occur in the text around the passage; a shorter part must match in full. An item is
    leaked if both parts reach ``min_overlap``, or if one part with at least ``min_lone_words`` words reaches
    ``min_lone_overlap``. Items with fewer than ``min_item_words`` words can match by chance and are never flagged;
    ``find_exempt_items`` lists them.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.6
    min_lone_overlap: float = 0.9
    min_lone_words: int = 8
    min_item_words: int = 5

    def overlap(self, part: list[int], text: list[int]) -> float | None:
        """Return the fraction of ``part`` covered by n-grams shared with ``text``, or None if ``part`` is empty."""
        if not part:
            return None
        n = min(self.run_words, len(part))
        text_ngrams = set(zip(*(text[offset:] for offset in range(n))))
        match_starts = [
            start
            for start in range(len(part) - n + 1)
            if tuple(part[start : start + n]) in text_ngrams
        ]
        return len(
            {start + offset for start in match_starts for offset in range(n)}
        ) / len(part)

    def is_leak(self, parts: list[list[int]], overlaps: list[float | None]) -> bool:
        part_stats = [
            (len(part), overlap) for part, overlap in zip(parts, overlaps) if part
        ]
        single_part_match = any(
            n_words >= self.min_lone_words and overlap >= self.min_lone_overlap
            for n_words, overlap in part_stats
        )
        all_parts_match = all(overlap >= self.min_overlap for _, overlap in part_stats)
        return (
            single_part_match
            or all_parts_match
            and sum(map(len, parts)) >= self.min_item_words
        )


class ItemIndex:
    """Index over one shard of benchmark items, with postings for retrieval and tokens for verification."""

    def __init__(self, postings: pa.Table, items: pa.Table):
        term_ids, vocabulary = pd.factorize(postings["term"].to_numpy())
        entry_ids, sections = pd.factorize(postings["section"].to_numpy())
        self._vocabulary = pd.Index(vocabulary)
        self._index = BlockMaxIndex(term_ids, entry_ids, postings["impact"].to_numpy())
        self._item_of_entry = np.empty(len(sections), np.int64)
        self._item_of_entry[entry_ids] = pd.Index(items["item"].to_numpy()).get_indexer(
            postings["item"].to_numpy()
        )
        self._ids = items["item_id"].to_pylist()
        parts = map(from_lists, (items["question"], items["answer"]))
        self._parts = [(words, lengths_to_offsets(lengths)) for words, lengths in parts]

    def leaks(self, texts: pa.Array, rules: LeakRules) -> list[list[dict]]:
        """Return the leaked items in each text, keeping each item's best passage by score, then by overlap."""
        tokens = find_terms(texts)
        words = tokens.hashes().view(np.int64)
        text_offsets = lengths_to_offsets(tokens.counts)
        best_matches: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        best_ranks: dict[tuple[int, int], tuple[float, float]] = {}
        for row, start, item, score in self.retrieve(
            words, tokens.counts, rules.min_score
        ):
            rounded_score = round(score, 9)
            best_rank = best_ranks.get((row, item), (0, 0))
            if (rounded_score, 0) <= best_rank:
                continue
            parts = [
                all_words[offsets[item] : offsets[item + 1]].tolist()
                for all_words, offsets in self._parts
            ]
            margin = sum(map(len, parts))
            text = words[text_offsets[row] : text_offsets[row + 1]]
            context = text[
                max(start - margin, 0) : start + 2 * _SECTION_WORDS + margin
            ].tolist()
            overlaps = [rules.overlap(part, context) for part in parts]
            mismatch = sum(1 - overlap for overlap in overlaps if overlap is not None)
            if (
                rules.is_leak(parts, overlaps)
                and (rounded_score, -mismatch) > best_rank
            ):
                best_ranks[row, item] = rounded_score, -mismatch
                best_matches[row][item] = dict(
                    zip(
                        _LEAKS_TYPE.value_type.names,
                        (self._ids[item], score, *overlaps),
                    )
                )
        return [list(leaks.values()) for leaks in best_matches]

    def retrieve(
        self, words: np.ndarray, counts: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with every passage and yield (text index, passage word offset, item index, score) per hit."""
        passage_counts = np.maximum(-(-counts // _SECTION_WORDS) - 1, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        passage_rows = parent_indices(passage_counts)
        term_ids = self._vocabulary.get_indexer(words)
        in_vocab = np.flatnonzero(term_ids >= 0)
        word_rows = parent_indices(counts)[in_vocab]
        later_passage = (
            passage_offsets[word_rows] + ranges(0, counts)[in_vocab] // _SECTION_WORDS
        )
        passages = np.maximum(
            later_passage - 1, passage_offsets[word_rows]
        ), np.minimum(later_passage, passage_offsets[word_rows + 1] - 1)
        keys = np.sort(
            np.concatenate([passage << 32 | term_ids[in_vocab] for passage in passages])
        )
        keys = keys[runs(keys)[0]]
        query_lengths = np.bincount(keys >> 32, minlength=len(passage_rows))
        for passage, entry_id, score in self._index.search(
            keys & 0xFFFFFFFF, query_lengths, min_score
        ):
            start = (passage - passage_offsets[passage_rows[passage]]) * _SECTION_WORDS
            yield int(passage_rows[passage]), int(start), int(
                self._item_of_entry[entry_id]
            ), score


def to_continuation_items(passages: DataFrame) -> DataFrame:
    """Convert each ``text`` to a continuation task, with the first half as the question and the rest as the answer."""
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    half = F.ceil(F.size(words) / 2).cast("int")
    question, answer = (
        F.array_join(F.slice(words, start, half), " ") for start in (1, half + 1)
    )
    return passages.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (sorted by ``item_id``) for each row of ``docs``.

    ``items`` has columns ``item_id``, ``question`` and ``answer``. Each leak holds the item id, BM25 ``score``,
    ``question_overlap`` and ``answer_overlap``. The corpus is scanned once per ``shard_words`` indexed words;
    words in a part that is also indexed separately count twice.

    Texts are never truncated, and null or empty texts are uncontaminated. An item with only one part is evaluated
    on that part, and an item with neither is never flagged. Items are deduplicated. Null and duplicate ids are passed
    through, other columns are ignored, and either input may be empty.
    """
    annotated = _with_leaks(docs.select("doc_id", "text"), items, rules, shard_words)
    return annotated.selectExpr(
        "document.doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_sort(leaks) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, items, rules, shard_words)
        .where("size(leaks) = 0")
        .select("document.*")
    )


def find_exempt_items(items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items too short to be flagged as leaked, so they can be reviewed."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(find_terms(texts).counts)

    word_counts = items.select(
        "item_id", count_words(F.concat_ws(" ", "question", "answer")).alias("n_words")
    )
    return word_counts.where(
        F.col("n_words") < min(rules.min_item_words, rules.min_lone_words)
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules, shard_words: int
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``leaks``.

    The first shard is searched inline. Each additional shard needs a separate scan that materializes only its hits.
    """
    search_exprs = (
        _search(docs, shard, rules)
        for shard in build_index_shards(items, shard_words, rules)
    )
    documents = docs.select(F.struct("*").alias("document"))
    empty_leaks = F.array().cast(from_arrow_type(_LEAKS_TYPE))
    annotated = documents.withColumn("leaks", next(search_exprs, empty_leaks))
    # Use a text hash as the join key: leaks depend only on the text, and ids may be null or duplicated.
    digest = F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("digest")
    # posexplode_outer prevents Spark from inferring a filter that would evaluate the search UDF twice per text.
    shard_scans = (
        documents.select(digest, F.posexplode_outer(leaks).alias("place", "leak"))
        for leaks in search_exprs
    )
    shard_hits = [materialize(scan.where("place IS NOT NULL")) for scan in shard_scans]
    if not shard_hits:
        return annotated
    all_hits = union_all(
        hits.withColumn("shard", F.lit(shard_id))
        for shard_id, hits in enumerate(shard_hits)
    )
    hits_by_digest = all_hits.dropDuplicates(["digest", "shard", "place"]).groupBy(
        "digest"
    )
    extra_leaks = materialize(hits_by_digest.agg(F.collect_list("leak").alias("more")))
    keyed = annotated.select(
        "*", digest, F.xxhash64(F.to_json("document")).alias("spread")
    )
    joined = lookup_join(
        keyed, extra_leaks, "digest", "spread", "left", hot_in=documents.select(digest)
    )
    return joined.select(
        "document", F.concat("leaks", F.coalesce("more", empty_leaks)).alias("leaks")
    )


def _search(
    docs: DataFrame, shard: tuple[pa.Table, pa.Table], rules: LeakRules
) -> Column:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(*broadcast_shard.value)
        for texts in batches:
            yield pa.array(
                [
                    leaks
                    for chunk in text_slices(texts)
                    for leaks in index.leaks(texts[chunk], rules)
                ],
                _LEAKS_TYPE,
            )

    return detect_leaks("document.text")


def build_index_shards(
    items: DataFrame, shard_words: int, rules: LeakRules = LeakRules()
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield ``ItemIndex`` arguments for one shard per ``shard_words`` words, using global BM25 statistics."""
    distinct_items = items.selectExpr(
        "bigint(item_id)", "string(question) AS text", "string(answer)"
    ).distinct()
    hashed = distinct_items.withColumn("item", F.xxhash64(F.to_json(F.struct("*"))))
    tokenized = materialize(hashed.mapInArrow(_tokenize_items, _TOKENIZED_ITEM_SCHEMA))
    sections = _split_into_sections(tokenized, rules.min_lone_words)
    joint_length = F.when(F.col("is_joint"), F.col("length"))
    section_count, joint_words, indexed_words = sections.agg(
        F.count(joint_length), F.sum(joint_length), F.sum("length")
    ).first()
    if not section_count:
        return
    postings = _build_bm25_postings(
        sections, section_count, joint_words / section_count
    )
    shard_count = -(-indexed_words // shard_words)
    for shard_id in range(shard_count):
        in_shard = F.pmod("item", F.lit(shard_count)) == shard_id
        # Sections of equal length have similar impacts, so numbering them by length keeps block-max bounds tight.
        shard_postings = postings.where(in_shard).toArrow()
        shard_postings = shard_postings.sort_by(
            [(name, "ascending") for name in ("length", "section", "term")]
        )
        yield shard_postings, tokenized.where(in_shard).where(
            "size(question) + size(answer) > 0"
        ).toArrow()


def _tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        parts = {
            "question": find_terms(chunk["text"]),
            "answer": find_terms(chunk["answer"]),
        }
        word_hashes = {
            name: to_lists(tokens.hashes().view(np.int64), tokens.counts)
            for name, tokens in parts.items()
        }
        yield pa.record_batch(
            {"item": chunk["item"], "item_id": chunk["item_id"], **word_hashes}
        )


def _split_into_sections(items: DataFrame, min_lone_words: int) -> DataFrame:
    """Split each item, and each part that can leak on its own, into the fewest evenly sized sections."""
    can_leak_alone = (
        f"size(own) >= {min_lone_words} AND size(own) < size(question) + size(answer)"
    )
    spans_sql = f"concat(array(concat(question, answer)), filter(array(question, answer), own -> {can_leak_alone}))"
    spans = items.selectExpr("item", f"posexplode({spans_sql}) AS (span, words)").where(
        "size(words) > 0"
    )
    spans_with_counts = spans.withColumn(
        "parts", F.ceil(F.size("words") / _SECTION_WORDS)
    )
    start = "part * size(words) div parts"
    stop = "(part + 1) * size(words) div parts"
    sections_sql = f"transform(sequence(0, parts - 1), part -> slice(words, {start} + 1, {stop} - {start}))"
    sections = spans_with_counts.selectExpr(
        "item", "span", f"posexplode({sections_sql}) AS (part, words)"
    )
    return sections.selectExpr(
        "item",
        "xxhash64(item, span, part) AS section",
        "span = 0 AS is_joint",
        "words",
        "size(words) AS length",
    )


def _build_bm25_postings(
    sections: DataFrame, section_count: int, mean_length: float
) -> DataFrame:
    """Build postings with BM25 impacts normalized per section.

    IDF is computed from the joint question-and-answer sections, which cover each word of an item exactly once.
    """
    terms = sections.select(
        "item", "section", "is_joint", "length", F.explode("words").alias("term")
    )
    term_freqs = materialize(
        terms.groupBy(*terms.columns).agg(F.count("*").alias("uses"))
    )
    doc_freq = F.count_if("is_joint")
    idf = term_freqs.groupBy("term").agg(
        F.log1p((section_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    saturation = F.col("uses") + _K1 * (1 - _B + _B * F.col("length") / mean_length)
    weight = F.col("idf") * F.col("uses") * (_K1 + 1) / saturation
    section_window = Window.partitionBy("item", "section").orderBy("term")
    section_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    impact = (weight / F.sum(weight).over(section_window)).alias("impact")
    return lookup_join(term_freqs, idf, "term", "section").select(
        "item", "section", "length", "term", impact
    )
