"""Tests for the predefined queries and the pipeline against a recorded corpus."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tests.compare import assert_same_rows, get_reference_sql
from tests.llm import corpus
from tickbars.llm import __main__ as command_line
from tickbars.llm import queries


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def join_with_table(result_df, data_dir, table_name):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(
            pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas(), on="doc_id"
        )
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(get_reference_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_language_predictions_are_accurate_on_held_out_docs(spark, data_dir):
    languages_pdf = join_with_table(
        queries.document_languages(spark, data_dir), data_dir, "documents"
    )
    assert languages_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages_pdf.doc_id
    ]
    assert (languages_pdf.lang_pred == languages_pdf.lang)[
        languages_pdf.held_out
    ].mean() > 0.98


def test_classifier_predictions_match_labels(spark, data_dir):
    quality_pdf = join_with_table(
        queries.quality_rule_verdicts(spark, data_dir), data_dir, "labels"
    )
    sample_pdf = join_with_table(
        queries.importance_sample(spark, data_dir), data_dir, "labels"
    )
    toxicity_pdf = join_with_table(
        queries.toxicity_scores(spark, data_dir), data_dir, "labels"
    )
    assert (quality_pdf.kept == quality_pdf.quality)[
        ~quality_pdf.base_failed
    ].mean() > 0.98
    assert (sample_pdf.kept == sample_pdf.quality).mean() > 0.96
    assert (toxicity_pdf.toxic_x == toxicity_pdf.toxic_y).mean() > 0.96


def test_shard_and_packed_piece_checksums_match_content(spark, data_dir):
    for row in join_with_table(
        queries.document_shards(spark, data_dir), data_dir, "documents"
    ).itertuples():
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    for row in join_with_table(
        queries.packed_pieces(spark, data_dir), data_dir, "documents"
    )[::7].itertuples():
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row.doc_tokens, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[row.start : row.start + row.length]),
        )


def test_segmentations_are_lossless_and_every_embedding_has_a_row(spark, data_dir):
    assert (
        queries.sampled_segmentations(spark, data_dir).filter("NOT lossless").isEmpty()
    )
    expected = pq.read_metadata(f"{data_dir}/embeddings.parquet").num_rows
    assert queries.embedding_duplicates(spark, data_dir).count() == expected


def test_cli_writes_query_output(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["document_shards", data_dir, str(tmp_path / "shards")])
    assert (
        spark.read.parquet(str(tmp_path / "shards")).select("shard").distinct().count()
        == queries.NUM_SHARDS
    )
