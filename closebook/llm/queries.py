"""Corpus operators configured with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored as
``<table>.parquet``. It is never modified: archives, shards and token files go to the shared scratch directory.
Jobs that need caller-supplied input, such as edits or curated embeddings, take a DataFrame instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import escape_glob
from closebook.llm import (
    decontamination,
    html_text,
    line_templates,
    mixing,
    quality,
    simhash,
    token_files,
    warc,
)
from closebook.llm.embedding_dedup import find_duplicate_groups
from closebook.llm.hard_negatives import mine_hard_negatives
from closebook.llm.sharding import write_shards
from closebook.llm.token_trees import apply_edits, build_token_trees
from closebook.llm.tokenizing import get_tokenizer_path
from closebook.llm.whitening import fit_whitening
from closebook.scratch import materialize, scratch_path

CLEAN_GRADE = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.93
WEIGHT_CYCLE, MAX_EPOCHS = (1, 2, 3), 3
VOCABULARY, END_ID = "word_bpe_49k.json", 2
TOKEN_COUNT_VOCABULARY = "byte_bpe_50k.json"
ANCHOR_INTERVAL = 50
NUM_SHARDS = 16
NUM_WHITENED_COMPONENTS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.OrdinalModel:
    """Train the quality classifier on the labelled documents."""
    grades = quality.grades_from_flags(read_table(spark, data_dir, "labels"))
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), grades)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.to_continuation_items(
        read_table(spark, data_dir, "benchmark")
    )


def store_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write documents to token files, then decode them and return each document's location, length and checksum."""
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, folder, get_tokenizer_path(VOCABULARY), END_ID)
    return token_files.read_token_files(docs.sparkSession, folder, with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of being clean prose."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
        CLEAN_GRADE,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, then read back each page's record with references resolved."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), archive_dir
    )
    index = warc.read_index(spark, archive_dir)
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), hashed AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567' AS digits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([digits[('0b' || substr(bits, 5 * n + 1, 5))::INT + 1] FOR n IN range(32)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM hashed
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group within its label, along with the audited recall."""
    return find_duplicate_groups(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0 AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= {MIN_COSINE}
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links, min(other) AS component_id,
    min(other) = vec_id AS kept, 1.0::DOUBLE AS recall
FROM reach
GROUP BY vec_id
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full corpus to token files and return each document's location in them."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning each document with the benchmark items it contains."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose budget equals the corpus size."""
    text = F.col("text")
    metric_cols = mixing.word_count(text).alias("size"), mixing.prose_weight(
        text
    ).alias("quality")
    docs = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", *metric_cols
        )
    )
    weights = mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    mixed = mixing.mix_sources(
        docs, weights, F.col("size"), F.col("quality"), max_epochs=MAX_EPOCHS
    )
    return mixed.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "document.source",
        "copies",
    )


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus, keeping them only in the first document they appear in."""
    return line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents"), keep_first=True
    )


def edited_token_counts(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each document's total token count before and after edits, and the number of re-encoded characters."""
    tokenizer_path = get_tokenizer_path(TOKEN_COUNT_VOCABULARY)
    edited = apply_edits(build_token_trees(docs, tokenizer_path), edits, tokenizer_path)
    return edited.selectExpr(
        "doc_id",
        "tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "n_edits",
        "reencoded_chars",
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine triplets using every 50th id as an anchor: its five nearest positives, with three hard negatives each."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shuffled shards, then read back each document's location, size and checksum.

    Shards are balanced by row count (``rows``). Adding a shard redistributes all rows, so ``grown_shard`` is null.
    """
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    text_expr = "binary(coalesce(document.text, ''))"
    return shards.selectExpr(
        "document.doc_id",
        f"length({text_expr}) + 1L AS size",
        f"crc32({text_expr}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """Whiten each integer ``embedding``, returning one row per leading component along with fit diagnostics.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null if it overflows a long.
    """
    vector = F.col("embedding")
    model = fit_whitening(embeddings, vector, NUM_WHITENED_COMPONENTS)
    n = F.lit(model.count).cast("long")
    sums = F.lit(list(map(str, model.sums))).try_cast("array<long>")
    scaled_diffs = F.zip_with(
        vector, sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    projected = embeddings.select(
        "vec_id", deviation.alias("deviation"), model.whiten(vector).alias("whitened")
    )
    # posexplode_outer prevents Spark from inferring a filter that would whiten every vector a second time.
    coordinates = projected.select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    ).filter("pos IS NOT NULL")
    return coordinates.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )
