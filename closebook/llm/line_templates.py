"""Remove lines whose template recurs across documents, using a fixed-depth parse tree from log parsing.

As in Drain (He et al., 2017), obvious variable tokens (those containing a digit, ``@``, ``/`` or ``=``) are
masked, and each line is routed to a *leaf* by its token count and leading tokens. A masked line is called a *form*.
Within a leaf, a form's frequent tokens are kept and the rest are replaced with ``<*>``. This step aggregates token
counts by position instead of processing lines sequentially, so templates are independent of row order and
partitioning, and a skewed leaf can be split across tasks without changing the result.

All non-blank lines are counted. Lines containing only variable tokens are counted unmasked, since masking would
make all addresses, numeric rows and unspaced sentences containing a digit look alike.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    ranges,
    sums,
    text_chunks,
    to_lists,
)
from closebook.llm.words import (
    WORD_PATTERN,
    byte_set,
    find_words,
    has_bytes,
    hash_lists,
    hash_pairs,
)
from closebook.operators.skew import lookup_join, get_shuffle_partitions
from closebook.scratch import materialize

_VARIABLE_CHARS = "0123456789@/="
_VARIABLE_BYTES = byte_set(_VARIABLE_CHARS.encode())
_WILDCARD = 0
_LINE_SCHEMA = "doc_id long, text_hash long, line int, leaf long, form long, length int"
_FORM_SCHEMA = (
    "form long, template long, lines long, support long, variables array<int>"
)


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for the template parse tree.

    ``leading_tokens`` is the tree depth below the token-count level. A template retains at least a ``similarity``
    fraction of its tokens, and no fewer than ``min_fixed_tokens``. No variables are learned for shorter lines, so
    their form is their template. ``task_tokens`` limits the tokens per task and does not affect results.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_fixed_tokens: int = 4
    task_tokens: int = 1_000_000

    def descend(
        self, batches: Iterable[pa.RecordBatch], with_tokens: bool
    ) -> Iterator[pa.RecordBatch]:
        """Mask each non-blank line and assign it to a leaf.

        If ``with_tokens`` is set, include the token hashes and yield only lines eligible for template learning.
        """
        for chunk in text_chunks(batches):
            lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
            line_counts = pc.list_value_length(lines).to_numpy()
            words = find_words(lines.flatten())
            hashes = words.hashes()
            tokens = hashes.astype(np.int32) | 1
            variable_offsets = np.flatnonzero(has_bytes(words.data, _VARIABLE_BYTES))
            tokens[np.searchsorted(words.ends, variable_offsets, "right")] = _WILDCARD
            depths = np.minimum(words.counts, self.leading_tokens)
            prefix_hashes = hash_lists(
                tokens[ranges(lengths_to_offsets(words.counts)[:-1], depths)], depths
            )
            fixed_counts = sums(tokens != _WILDCARD, words.counts)
            is_short = fixed_counts < max(self.min_fixed_tokens, 1)
            forms = hash_lists(tokens, words.counts)
            short_idx = ranges(
                lengths_to_offsets(words.counts)[:-1][is_short], words.counts[is_short]
            )
            is_masked = (tokens[short_idx] == _WILDCARD) & np.repeat(
                fixed_counts[is_short] > 0, words.counts[is_short]
            )
            # Use the full hashes: a corpus has enough single-word lines for 32-bit hashes to collide.
            forms[is_short] = hash_lists(
                np.where(is_masked, _WILDCARD, hashes[short_idx]),
                words.counts[is_short],
            )
            columns = {
                "doc_id": chunk["doc_id"].take(parent_indices(line_counts)),
                "text_hash": chunk["text_hash"].take(parent_indices(line_counts)),
                "line": np.int32(ranges(0, line_counts)),
                "leaf": hash_pairs(words.counts, prefix_hashes).view(np.int64),
                "form": forms.view(np.int64),
                "length": np.int32(words.counts),
            }
            parsed = pa.record_batch(
                columns | {"tokens": to_lists(tokens, words.counts)}
                if with_tokens
                else columns
            )
            yield parsed.filter(~is_short if with_tokens else words.counts > 0)

    def generalize(self, min_lines: int, forms: pa.Table, totals: pa.Table) -> pa.Table:
        """Infer a template for each form with variable fields. ``totals`` holds global token counts for skewed leaves.

        A form's *support* is the number of lines sharing the least frequent token it must retain. Tokens shared
        by at most half that many lines are treated as variables.
        """
        forms = _aggregate_forms(forms, min_lines)
        (tokens, lengths), weights = (
            from_lists(forms["tokens"]),
            forms["lines"].to_numpy(),
        )
        rows = parent_indices(lengths)
        positions = ranges(0, lengths)
        is_word = tokens != _WILDCARD
        key_codes, unique_keys = pd.factorize(
            _hash_token_positions(forms["leaf"].to_numpy()[rows], positions, tokens)
        )
        key_counts = np.bincount(key_codes, weights[rows], len(unique_keys)).astype(
            np.int64
        )
        skewed_keys = _hash_token_positions(
            *(totals[name].to_numpy() for name in ("leaf", "position", "token"))
        )
        key_counts[pd.Index(unique_keys).get_indexer(skewed_keys)] = totals[
            "lines"
        ].to_numpy()
        counts = key_counts[key_codes] * is_word

        n_fixed = np.maximum(
            np.ceil(self.similarity * sums(is_word, lengths)).astype(np.int64),
            self.min_fixed_tokens,
        )
        sorted_counts = np.sort(rows << 40 | counts) & ((1 << 40) - 1)
        support = sorted_counts[lengths_to_offsets(lengths)[1:] - n_fixed]
        is_variable = is_word & (2 * counts <= support[rows])
        variable_counts = sums(is_variable, lengths)
        columns = {
            "form": forms["form"],
            "template": hash_lists(
                np.where(is_variable, _WILDCARD, tokens), lengths
            ).view(np.int64),
            "lines": weights,
            "support": support,
            "variables": to_lists(np.int32(positions[is_variable]), variable_counts),
        }
        return pa.table(columns).filter(
            pa.array((variable_counts > 0) & (support >= min_lines))
        )


def _hash_token_positions(
    leaves: np.ndarray, positions: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    return hash_pairs(hash_pairs(leaves, positions), tokens)


def _aggregate_forms(forms: pa.Table, min_lines: int) -> pa.Table:
    """Sum line counts per form and drop leaves with too few lines to produce a template."""
    weights, (leaf_codes, _) = forms["lines"].to_numpy(), pd.factorize(
        forms["leaf"].to_numpy()
    )
    _, first_idx, codes = np.unique(
        forms["form"].to_numpy(), return_index=True, return_inverse=True
    )
    is_eligible = forms["is_crowded"].to_numpy() | (
        np.bincount(leaf_codes, weights)[leaf_codes] >= min_lines
    )
    deduped = (
        forms.drop_columns("lines")
        .take(first_idx)
        .append_column("lines", [np.int64(np.bincount(codes, weights))])
    )
    return deduped.filter(pa.array(is_eligible[first_idx]))


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return the lines whose template occurs under at least ``min_documents`` distinct document IDs.

    Each row contains ``doc_id``, ``text_hash``, the zero-based ``line`` number, the ``template`` hash, the positions
    of the learned ``variables``, and the template's ``documents`` count and ``first_doc_id``.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = materialize(
        texts.mapInArrow(partial(tree.descend, with_tokens=False), _LINE_SCHEMA)
    )
    parsed = lookup_join(
        lines,
        _learn_templates(texts, lines, min_documents, tree),
        "form",
        "doc_id",
        "left",
    )
    parsed = parsed.selectExpr(
        "doc_id",
        "text_hash",
        "line",
        "coalesce(template, form) AS template",
        "variables",
    )
    parsed = materialize(parsed)
    doc_freq = parsed.groupBy("template").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return lookup_join(
        parsed,
        materialize(doc_freq.where(F.col("documents") >= min_documents)),
        "template",
        "doc_id",
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines identified by ``find_recurring_lines``, returning one row per input row.

    The output contains ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_dropped``, the ``dropped_lines`` numbers
    and their distinct ``templates``. If ``keep_first`` is set, each template is retained in the document with the
    lowest ID. Otherwise, heavily duplicated documents lose all their lines, so deduplicate documents first.

    Text is split on line feeds and each line is parsed in full. Null and empty texts are unchanged. Rows sharing
    an ID count as one document; rows with a null ID are cleaned but do not count toward document frequency.
    Other columns are ignored, and empty input produces empty output.
    """
    lines = find_recurring_lines(docs, min_documents, tree)
    lines = lines.where("NOT doc_id <=> first_doc_id") if keep_first else lines
    dropped = lines.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.array_sort(F.collect_set(F.struct("line", "variables"))).alias("dropped")
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    joined = docs.select(join_key.alias("key"), "text").join(
        materialize(dropped), "key", "left"
    )
    split_docs = joined.selectExpr(
        "key.doc_id",
        r"split(text, '\n') AS lines",
        "coalesce(dropped, array()) AS dropped",
    )
    retained_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped.line), line -> get(lines, line))"
    return split_docs.select(
        "doc_id",
        F.when(F.isnotnull("lines"), F.array_join(F.expr(retained_expr), "\n")).alias(
            "text"
        ),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.size("dropped").alias("n_dropped"),
        F.col("dropped.line").alias("dropped_lines"),
        F.array_distinct(F.transform("dropped", _format_template)).alias("templates"),
    )


def _format_template(dropped: Column) -> Column:
    """Format a dropped entry of ``lines`` as a template, replacing masked and learned variables with ``<*>``."""

    def has_variable_char(word: Column) -> Column:
        return word.rlike(f"[{_VARIABLE_CHARS}]")

    def mask_word(word: Column, position: Column) -> Column:
        is_variable = has_variable_char(word) | F.array_contains(
            dropped.variables, position
        )
        return F.when(is_variable, "<*>").otherwise(word)

    words = F.regexp_extract_all(F.get("lines", dropped.line), F.lit(WORD_PATTERN), 0)
    return F.array_join(
        F.when(F.forall(words, has_variable_char), words).otherwise(
            F.transform(words, mask_word)
        ),
        " ",
    )


def _learn_templates(
    texts: DataFrame, lines: DataFrame, min_lines: int, tree: TemplateTreeConfig
) -> DataFrame:
    """Return the ``template`` and ``variables`` for each ``form`` with learned variables.

    Lines are hash-partitioned by leaf into task-sized groups. Skewed leaves are deduplicated and partitioned by
    form instead; Spark aggregates their token counts globally and sends them to the groups that need them.
    """
    [n_tokens] = lines.agg(F.coalesce(F.sum("length"), F.lit(0))).first()
    n_groups = max(
        -(-n_tokens // tree.task_tokens), get_shuffle_partitions(texts.sparkSession)
    )
    sizes = lines.groupBy("leaf").agg(F.sum("length").alias("tokens"))
    skewed_leaves = materialize(
        sizes.where(F.col("tokens") > n_tokens / n_groups / 2).selectExpr(
            "leaf", "true AS is_crowded"
        )
    )

    parsed = texts.mapInArrow(
        partial(tree.descend, with_tokens=True), f"{_LINE_SCHEMA}, tokens array<int>"
    )
    parsed = lookup_join(parsed, skewed_leaves, "leaf", "doc_id", "left")
    form_cols = "leaf", "form", "tokens"
    regular = parsed.where("is_crowded IS NULL")
    regular = regular.selectExpr(
        f"pmod(leaf, {n_groups}) AS group",
        *form_cols,
        "1L AS lines",
        "false AS is_crowded",
    )
    skewed = (
        parsed.where("is_crowded").groupBy(*form_cols).agg(F.count("*").alias("lines"))
    )
    skewed = materialize(
        skewed.selectExpr(
            f"pmod(form, {n_groups}) AS group",
            *form_cols,
            "lines",
            "true AS is_crowded",
        )
    )
    exploded = skewed.selectExpr(
        "group AS needed_by", "leaf", "lines", "posexplode(tokens) AS (position, token)"
    )
    global_count = F.sum(F.sum("lines")).over(
        Window.partitionBy("leaf", "position", "token")
    )
    totals = exploded.groupBy("needed_by", "leaf", "position", "token").agg(
        global_count.alias("lines")
    )

    def generalize(forms: pa.Table, counts: pa.Table) -> pa.Table:
        return tree.generalize(min_lines, forms, counts)

    grouped = (
        regular.union(skewed)
        .groupBy("group")
        .cogroup(materialize(totals).groupBy("needed_by"))
    )
    forms = materialize(grouped.applyInArrow(generalize, _FORM_SCHEMA))
    # Common words can co-occur by chance. In a valid template, most lines with its rarest token contain all the others.
    template_stats = forms.groupBy("template").agg(
        F.sum("lines").alias("lines"), F.max("support").alias("support")
    )
    valid = materialize(template_stats.where("2 * lines >= support").select("template"))
    return materialize(
        lookup_join(forms, valid, "template", "form", "semi").select(
            "form", "template", "variables"
        )
    )
