"""Predefined corpus queries. Each is a function of ``(spark, data_dir)`` that applies one operator to a table.

``data_dir`` contains ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. Queries that can be
expressed in SQL are followed by an equivalent DuckDB statement, ``<QUERY>_SQL``, and the tests compare the two.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tickbars.llm import (
    importance,
    language,
    merge_dropout,
    packing,
    quality_rules,
    sharding,
    substrings,
    toxicity,
)
from tickbars.llm.embeddings import near_duplicate_vectors
from tickbars.llm.jaccard import JaccardJoin
from tickbars.llm.tokens import tokenize

NUM_SHARDS = 16
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).groups()


NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ), shingled AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER ahead, lead(word, 2) OVER ahead,
            lead(word, 3) OVER ahead, lead(word, 4) OVER ahead) AS shingle
        FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
    ), sizes AS (SELECT doc_id, count(*) AS size FROM shingled GROUP BY doc_id),
    held AS (SELECT * FROM shingled JOIN sizes USING (doc_id)),
    links AS (
        SELECT one.doc_id, other.doc_id AS partner FROM held one JOIN held other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ), reached(doc_id, partner) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
        if(size > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS copy_of
    FROM documents LEFT JOIN sizes USING (doc_id)
    JOIN (SELECT doc_id, min(partner) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting text labeled as good, and whether it is sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return importance.resample(
        docs,
        importance.fit_importance(docs, read_corpus_table(spark, data_dir, "labels")),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with 10% BPE dropout and check that the piece ids decode to the original text."""
    model = merge_dropout.PieceModel(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = docs.select(
        "doc_id", "text", merge_dropout.encode(model).alias("piece_ids")
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").alias("n_pieces"),
        merge_dropout.decode(model, "piece_ids")
        .eqNullSafe(col("text"))
        .alias("lossless"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    prediction = language.identify_language(
        language.fit_languages(docs.filter(~held_out))
    )
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a digest of the remaining words."""
    deduplicated_df = substrings.find_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
    WITH worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ), judged AS (
        SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows
    ), covered AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's spam probability and, given that, its toxicity probability. Spam is ``quality`` 0."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    chain = toxicity.fit_classifier_chain(docs, labels, ["spam", "toxic"])
    return docs.select(
        "doc_id", toxicity.category_probabilities(chain).alias("chance")
    ).select(
        "doc_id",
        (col("chance.toxic") > chain[-1].threshold).alias("toxic"),
        col("chance.toxic").alias("toxic_score"),
        col("chance.spam").alias("spam_score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, with their sizes and checksums, to 16 shards whose row counts differ by at most one."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return sharding.assign_shards(manifest_df, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its result under the base rules and those learned from ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = quality_rules.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality_rules.evaluate_quality(docs, rules)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces no longer than one sequence, each with its token ``ids`` and their checksum."""
    pieces_df = packing.split_into_pieces(
        tokenize(docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)),
        END_OF_DOCUMENT_ID,
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the location of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_pieces(
        tokenize_into_pieces(docs, tokenizer_dir).drop("ids"),
        packing.estimate_group_count(docs),
    )


QUERIES = (
    near_duplicate_groups,
    importance_sample,
    embedding_duplicates,
    sampled_segmentations,
    document_languages,
    repeated_passages,
    toxicity_scores,
    document_shards,
    quality_rule_verdicts,
    packed_pieces,
)
